"""Build a positional inverted index over a corpus and run phrase queries against it.

The index is partitioned by document, as in a search engine: each segment holds the postings for a few megabytes of
text. Posting lists therefore fit in a task regardless of term frequency, and neither indexing nor search shuffles them.

A word is a run of digits, ASCII letters and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.llm import ragged, varbyte
from stratamart.llm.storage import LARGE_ROW_WRITE_OPTIONS
from stratamart.llm.tasks import SLICE_BYTES, Columns, map_partitions, map_slices
from stratamart.llm.words import NOT_ALPHANUMERIC, Words
from stratamart.sources.scratch import create_temp_folder

# ``terms`` is the segment's space-separated vocabulary. Word positions run across all documents in the segment, and a
# posting is ``term id * words in the segment + position``; ``postings`` stores them sorted and delta-encoded.
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, n_words array<long>, terms binary, postings binary"
)
_MATCH_SCHEMA = "segment long, slot int, doc_id long, item_id string, start long, end long, exact boolean"
_CANDIDATE_BATCH_SIZE = 1 << 20


def write_index(
    documents: DataFrame, path: str, segment_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Index every word of each ``text``, write the segments to a new Parquet folder, and read them back."""
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    segments = map_slices(texts, _build_segment, _SEGMENT_SCHEMA, segment_bytes)
    segments.withColumn("segment", F.monotonically_increasing_id()).write.options(
        **LARGE_ROW_WRITE_OPTIONS
    ).parquet(path)
    return documents.sparkSession.read.parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``n_words`` of each indexed row, keyed by ``segment`` and its ``slot`` within it."""
    slots = index.selectExpr(
        "segment", "posexplode(arrays_zip(doc_ids, n_words)) AS (slot, document)"
    )
    return slots.selectExpr(
        "segment", "slot", "document.doc_ids AS doc_id", "document.n_words"
    )


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slop: int = 0,
    block_chars: int = 2 << 20,
) -> DataFrame:
    """Find the spans of indexed documents that match n-grams from the ``text`` of ``items``.

    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. It matches where a
    document contains its words in order with at most ``slop`` intervening words; a match with none is ``exact``.
    Overlapping or adjacent matches with the same item and ``exact`` flag are merged into one row: ``segment``,
    ``slot``, ``doc_id``, ``item_id`` as a string, and the zero-based word range from ``start`` to ``end`` (exclusive).

    Items are broadcast in blocks of ``block_chars`` plus at most one item; each block requires one scan of the index.
    """
    if window < 1 or slop < 0:
        raise ValueError("A window needs a word, and slop cannot be negative")
    spark = index.sparkSession
    path = create_temp_folder(spark, "matches")
    for block in _iter_item_blocks(items, block_chars):
        broadcast = spark.sparkContext.broadcast(block)
        map_partitions(
            index, partial(_search_segments, broadcast, window, slop), _MATCH_SCHEMA
        ).write.parquet(path, mode="append")
        broadcast.unpersist()
    return spark.read.schema(_MATCH_SCHEMA).parquet(path)


def _iter_item_blocks(
    items: DataFrame, block_chars: int
) -> Iterator[list[tuple[str, str]]]:
    block, n_chars = [], 0
    for item_id, text in (
        items.filter("text != ''")
        .selectExpr("string(item_id)", "text")
        .toLocalIterator()
    ):
        block.append((item_id, text))
        n_chars += len(text) + len(item_id or "")
        if n_chars >= block_chars:
            yield block
            block, n_chars = [], 0
    if block:
        yield block


def _split_words(texts: pa.Array) -> Words:
    return Words.split(texts, NOT_ALPHANUMERIC, lower=True)


def _build_segment(batch: pa.RecordBatch) -> Columns:
    words = _split_words(batch["text"])
    postings = np.sort(
        words.ids.astype(np.int64) * len(words.ids) + np.arange(len(words.ids))
    )
    all_terms = ragged.to_lists(
        words.vocabulary.cast(pa.binary()), np.array([0, len(words.vocabulary)])
    )
    batch_offsets = np.array([0, len(batch)])
    return {
        "doc_ids": ragged.to_lists(batch["doc_id"], batch_offsets),
        "n_words": ragged.to_lists(words.counts, batch_offsets),
        "terms": pc.binary_join(all_terms, b" "),
        "postings": [varbyte.encode(np.diff(postings, prepend=0))],
    }


@dataclass(frozen=True)
class _Segment:
    """A decoded index segment. Word positions run across all its documents; document ``d`` starts at ``offsets[d]``."""

    terms: pa.Array
    postings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def decode(cls, row: pa.StructScalar) -> "_Segment":
        offsets = ragged.lengths_to_offsets(row["n_words"].values.to_numpy())
        postings = np.cumsum(
            varbyte.decode(row["postings"].as_buffer(), offsets[-1]), dtype=np.int64
        )
        # Append a sentinel beyond all terms so that lookups past the last posting stay in bounds.
        postings = np.append(postings, np.iinfo(np.int64).max // 2)
        return cls(
            pc.split_pattern(row["terms"], " ").values.cast(pa.large_binary()),
            postings,
            offsets,
        )

    def following(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next position at or after the given one, or a position past the segment's end if none."""
        term_bases = term_ids * self.offsets[-1]
        return (
            self.postings[np.searchsorted(self.postings[:-1], term_bases + positions)]
            - term_bases
        )

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as (phrase index, start, end). ``phrases`` has one row of term ids per phrase."""
        n_words = self.offsets[-1]
        list_starts = np.searchsorted(
            self.postings, np.arange(len(self.terms) + 1) * n_words
        )
        frequencies = np.diff(list_starts)
        by_frequency = np.argsort(frequencies[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), by_frequency[:, 0]]
        batch_ids = (
            np.cumsum(frequencies[rarest_terms]) * (slop + 1) // _CANDIDATE_BATCH_SIZE
        )
        for batch in np.split(
            np.arange(len(phrases)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            # Generate candidate starts from each posting of the rarest term, minus the term's offset in the phrase.
            counts = frequencies[rarest_terms[batch]]
            phrase_idx = np.repeat(batch, counts)
            anchors = (
                self.postings[
                    ragged.concat_ranges(list_starts[rarest_terms[batch]], counts)
                ]
                % n_words
            )
            candidates = np.maximum(
                anchors - by_frequency[phrase_idx, 0] - np.arange(slop + 1)[:, None], 0
            )
            phrase_idx, start = np.divmod(
                ragged.sorted_distinct((phrase_idx * n_words + candidates).ravel()),
                n_words,
            )
            for term_offsets in by_frequency.T[1:]:
                offset = term_offsets[phrase_idx]
                within_slop = (
                    self.following(phrases[phrase_idx, offset], start + offset)
                    <= start + offset + slop
                )
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
            yield self._in_order(phrases, phrase_idx, start, slop)

    def _in_order(
        self, phrases: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the candidates whose terms appear in order, within the slop and within a single document."""
        end = first_end = self.following(phrases[phrase_idx, 0], start) + 1
        for term_ids in phrases.T[1:]:
            end = self.following(term_ids[phrase_idx], end) + 1
        document_end = self.offsets[np.searchsorted(self.offsets, start, "right")]
        is_match = (first_end == start + 1) & (
            end <= np.minimum(start + phrases.shape[1] + slop, document_end)
        )
        return phrase_idx[is_match], start[is_match], end[is_match]


def _search_segments(
    block: Broadcast, window: int, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    item_ids, texts = (
        pa.array(column, pa.string()) for column in zip(*block.value, strict=True)
    )
    words = _split_words(texts)
    ngrams_by_length = list(_windows_by_length(words, window))
    for row in (row for batch in batches for row in batch.to_struct_array()):
        segment = _Segment.decode(row)
        term_ids = (
            pc.index_in(words.vocabulary, segment.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        for item_indices, phrases in ngrams_by_length:
            phrases = term_ids[phrases]
            in_vocabulary = (phrases >= 0).all(axis=1)
            for phrase_idx, start, end in segment.occurrences(
                phrases[in_vocabulary], slop
            ):
                slot = np.searchsorted(segment.offsets, start, "right") - 1
                group_keys = np.stack(
                    [
                        slot,
                        item_indices[in_vocabulary][phrase_idx],
                        end - start == phrases.shape[1],
                    ]
                )
                (slot, matched_items, exact), start, end = _merge_spans(
                    group_keys, start, end
                )
                yield {
                    "segment": np.full(len(slot), row["segment"].as_py()),
                    "slot": slot,
                    "doc_id": row["doc_ids"].values.take(slot),
                    "item_id": item_ids.take(matched_items),
                    "start": start - segment.offsets[slot],
                    "end": end - segment.offsets[slot],
                    "exact": exact.astype(bool),
                }


def _windows_by_length(
    words: Words, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each distinct n-gram length, yield the item index of each n-gram and a matrix of their word ids."""
    lengths = np.minimum(words.counts, window)
    for length in ragged.sorted_distinct(lengths[lengths > 0]):
        item_indices = np.flatnonzero(lengths == length)
        counts = words.counts[item_indices] - length + 1
        starts = ragged.concat_ranges(words.offsets[item_indices], counts)
        yield np.repeat(item_indices, counts), words.ids[
            starts[:, None] + np.arange(length)
        ]


def _merge_spans(
    keys: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans that share a group key. ``keys`` has one column per span."""
    order = np.lexsort([start, *keys])
    keys = keys[:, order]
    start = start[order]
    end = end[order]
    # Offset each group past all earlier ones so that a single running maximum works across groups.
    group_offset = np.cumsum((np.diff(keys, prepend=-1) != 0).any(axis=0)) * (
        end.max(initial=0) + 1
    )
    running_max_end = np.maximum.accumulate(end + group_offset)
    boundaries = np.flatnonzero(
        start + group_offset > np.concatenate([[-1], running_max_end])[:-1]
    )
    return (
        np.ascontiguousarray(keys[:, boundaries]),
        start[boundaries],
        np.maximum.reduceat(end, boundaries),
    )
