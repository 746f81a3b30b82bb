"""Byte-aligned variable-length encoding of unsigned 32-bit integers, with lengths stored in separate control bytes.

See Lemire, Kurz and Rupp, "Stream VByte", Information Processing Letters 130, 2018. Each value takes one to four
little-endian data bytes. A control byte holds the lengths of four values, two bits each, least significant bits first.
All control bytes come first, so a table lookup on them locates every data byte and decoding is fully vectorized.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# For each control byte, a mask marking which of the 16 bytes of its four values are stored.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None, None] >> _SHIFTS[:, None]) & 3
).reshape(256, 16)


def encode(values: np.ndarray) -> bytes:
    """Encode ``values`` as control bytes followed by data bytes, zero-padding the last group of four."""
    padded = np.zeros(_group_count(len(values)) * 4, "<u4")
    padded[: len(values)] = values
    extra_bytes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    )
    control = np.zeros(len(padded) // 4, np.uint8)
    for index, shift in enumerate(_SHIFTS):
        control |= extra_bytes[index::4] << shift
    return (
        control.tobytes()
        + padded.view(np.uint8)[_stored_byte_indices(control)].tobytes()
    )


def decode(encoded: bytes, count: int) -> np.ndarray:
    """Decode the ``count`` values that were passed to :func:`encode`."""
    control, data = np.split(np.frombuffer(encoded, np.uint8), [_group_count(count)])
    byte_indices = _stored_byte_indices(control)
    if len(control) != _group_count(count) or len(byte_indices) != len(data):
        raise ValueError("The data bytes do not match their control bytes")
    values = np.zeros(len(control) * 4, "<u4")
    values.view(np.uint8)[byte_indices] = data
    return values[:count]


def _group_count(count: int) -> int:
    return (count + 3) // 4


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0))
