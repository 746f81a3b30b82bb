"""Encodes batches of text as token ids using the tokenizers library, caching the results for frequent words."""

import hashlib
import os
import re
import string
from array import array
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from stratamart.llm import ragged
from stratamart.llm.worker_memory import get_or_create

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 32

_BYTES = np.arange(256)
_IS_VISIBLE_ASCII = (_BYTES > 0x20) & (_BYTES < 0x7F)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_NON_SPACE_START = _IS_VISIBLE_ASCII | (
    (_BYTES > 0x7F) & ~np.isin(_BYTES, _UNICODE_SPACE_LEAD_BYTES)
)

# A byte-level model maps visible bytes to their Latin-1 characters, and the rest to code points starting at 256.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_ALPHABET = {byte: 256 + index for index, byte in enumerate(_INVISIBLE_BYTES)}
# Latin, Greek and Cyrillic letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")


class SharedTokenizer:
    """A tokenizer definition, broadcast once and loaded once per Python worker. Its size scales with the vocabulary.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` folder. No special tokens are added, special
    token strings in the input are treated as ordinary text, and truncation and padding are disabled.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text(encoding="utf-8")
        self._digest = hashlib.sha256(definition.encode()).digest()
        self._definition = spark.sparkContext.broadcast(definition)

    def __hash__(self) -> int:
        return hash(self._digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, SharedTokenizer) and self._digest == other._digest

    def load(self) -> Tokenizer:
        """Return a new tokenizer instance."""
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat uint32 token ids and offsets, appending ``end_id`` to each text if given. Nulls count as empty."""
        ids, offsets = get_or_create(self, partial(_load_encoder, self)).encode(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _CachingEncoder:
    """Splits texts at pre-tokenizer boundaries and caches each word's token ids until the cache is full."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        # Arrow arrays use a quarter of the memory of a dict, and the cache stays in the worker between tasks.
        self._words = self._ids = pa.array([], pa.large_binary())
        pre_tokenizer = tokenizer.pre_tokenizer
        self._splits_at_spaces = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = ragged.from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._splits_at_spaces:
            is_boundary[_find_word_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = ragged.to_binary(data, boundaries).dictionary_encode()
        ids, piece_offsets = ragged.from_binary(
            self._ids_of(pieces.dictionary).take(pieces.indices), np.uint32
        )
        return ids, piece_offsets[np.searchsorted(boundaries, text_offsets)]

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as one binary value. ``pieces`` must be distinct."""
        indices = pc.index_in(self._words, pieces)
        cached_indices = indices.drop_null().to_numpy()
        cached_ids = self._ids.filter(indices.is_valid())
        new_indices = np.delete(np.arange(len(pieces)), cached_indices)
        new_pieces = pieces.take(new_indices)
        new_ids = pa.array(
            map(self._tokenize, new_pieces.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        if len(self._words) < _MAX_CACHED_WORDS:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_pieces), _MAX_CACHED_WORD_BYTES
            )
            self._words = pa.concat_arrays(
                [self._words, new_pieces.filter(is_cacheable)]
            )
            self._ids = pa.concat_arrays([self._ids, new_ids.filter(is_cacheable)])
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([cached_indices, new_indices]))
        )

    def _tokenize(self, piece: bytes) -> bytes:
        text = piece.decode(errors="replace")
        if self._splits_at_spaces and _PLAIN_WORD.fullmatch(text):
            # A plain word needs no splitting, and calling the model directly is three times faster than the tokenizer.
            ids = [
                token.id
                for token in self._model.tokenize(
                    piece.decode("latin-1").translate(_BYTE_ALPHABET)
                )
            ]
        else:
            ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        return array("I", ids).tobytes()


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return offsets where a byte-level tokenizer starts a new word regardless of the wider context.

    These are whitespace after a visible character, a space before a non-whitespace character, and a period or comma
    after a letter.
    """
    inner = data[1:-1]
    spaces = np.flatnonzero(inner == ord(" ")) + 1
    newlines = np.flatnonzero(inner == ord("\n")) + 1
    punctuation = np.flatnonzero((inner == ord(".")) | (inner == ord(","))) + 1
    return np.concatenate(
        [
            spaces[
                _IS_VISIBLE_ASCII[data[spaces - 1]]
                | _IS_NON_SPACE_START[data[spaces + 1]]
            ],
            newlines[_IS_VISIBLE_ASCII[data[newlines - 1]]],
            punctuation[_IS_LETTER[data[punctuation - 1]]],
        ]
    )


def _load_encoder(shared: SharedTokenizer) -> _CachingEncoder:
    # Spark gives each task one core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(shared.load())
