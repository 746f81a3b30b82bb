"""Vectorized word tokenization and shingle hashing for batches of text, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stratamart.llm import ragged

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The odd 64-bit number nearest to 2 ** 64 divided by the golden ratio, a common multiplier for hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A tokenized, dictionary-encoded batch: text ``t`` consists of ``vocabulary[ids[offsets[t]:offsets[t + 1]]]``."""

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> "Words":
        """Split on runs of ASCII ``separators``. ``lower`` lowercases A-Z only. Null texts produce no words."""
        delimiter = separators[:1]
        table = bytes.maketrans(separators, delimiter * len(separators))
        empty = pa.scalar(b"", pa.large_binary())
        suffix = pa.scalar(delimiter, pa.large_binary())
        raw, text_offsets = ragged.from_binary(
            pc.binary_join_element_wise(texts.cast(pa.large_binary()), suffix, empty)
        )
        normalized = raw.tobytes().translate(table.lower() if lower else table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(normalized, np.uint8) != delimiter[0], prepend=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        word_bytes = np.frombuffer(normalized.translate(None, delimiter), np.uint8)
        encoded = ragged.to_binary(
            word_bytes, ragged.lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Sum the values of the words in each text, given one value per vocabulary entry."""
        return ragged.sum_lists(
            vocabulary_values.to_numpy(zero_copy_only=False)[self.ids], self.offsets
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's ``width``-word shingles, in order, and the shingle count per text.

        A non-empty text with fewer words produces one shingle. Hashes are stable across batches and processes.
        """
        vocabulary = self.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        padded_offsets = ragged.lengths_to_offsets(self.counts + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[ragged.concat_ranges(padded_offsets[:-1], self.counts)] = word_hashes[
            self.ids
        ]
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(width):
            hashes ^= padded[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return hashes[ragged.concat_ranges(padded_offsets[:-1], counts)], counts
