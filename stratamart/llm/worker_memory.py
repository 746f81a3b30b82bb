"""Per-worker object cache. Spark reuses Python workers across tasks and counts their memory against the executor's."""

from collections.abc import Callable, Hashable

import pyarrow as pa

_previous_task_cache: dict = {}
_current_task_cache: dict = {}


def get_or_create[T](key: Hashable, factory: Callable[[], T]) -> T:
    """Get or create an expensive object. It stays cached as long as consecutive tasks on this worker request it."""
    if key not in _current_task_cache:
        _current_task_cache[key] = (
            _previous_task_cache.pop(key) if key in _previous_task_cache else factory()
        )
    return _current_task_cache[key]


def end_task() -> None:
    """Evict cache entries that this task did not use, and release free memory to the operating system."""
    _previous_task_cache.clear()
    _previous_task_cache.update(_current_task_cache)
    _current_task_cache.clear()
    # Otherwise Arrow's allocator and the system allocator (used by NumPy) would each retain their peak allocation.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
