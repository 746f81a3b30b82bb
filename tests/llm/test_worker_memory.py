"""Tests for Arrow batch size limits and eviction of unused objects from the worker cache."""

from stratamart.llm.tasks import SLICE_BYTES, map_slices
from stratamart.llm.worker_memory import end_task, get_or_create
from tests.support import rows

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_cached_object_is_evicted_when_unused_for_one_task():
    cached = get_or_create("key", object)
    end_task()
    assert get_or_create("key", object) is cached
    end_task()
    end_task()
    assert get_or_create("key", object) is not cached


def test_batch_size_is_capped_unless_overridden_in_session(spark):
    def get_max_batch_bytes(session):
        texts_df = session.range(100, numPartitions=1).selectExpr(
            "repeat('x', 100000) AS text"
        )
        sizes_df = map_slices(
            texts_df,
            lambda batch: {"size": [batch.nbytes]},
            "size long",
            slice_bytes=1 << 30,
        )
        return max(rows(sizes_df))[0]

    assert get_max_batch_bytes(spark.newSession()) < 1.1 * SLICE_BYTES
    custom_session = spark.newSession()
    custom_session.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    assert get_max_batch_bytes(custom_session) >= 10_000_000
