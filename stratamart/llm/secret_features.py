"""Features for the secret classifier: character statistics, similarity to natural language, and surrounding context."""

import math
import re
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.llm.storage import stage
from stratamart.llm.tasks import Columns, map_slices
from stratamart.llm.words import NOT_ALPHANUMERIC, Words
from stratamart.sources.scratch import release_materialized

MIN_WORD_LETTERS = 4
MAX_WORD_LETTERS = 12

# Keywords that indicate a credential, a non-secret identifier, or a placeholder.
SECRET_WORDS = frozenset(
    "access api apikey auth authorization bearer credential credentials key pass passwd password private pwd secret "
    "signing token".split()
)
IDENTIFIER_WORDS = frozenset(
    "build checksum commit digest etag fingerprint hash id integrity md order request revision sha trace uuid "
    "version".split()
)
PLACEHOLDER_WORDS = frozenset(
    "changeme dummy example fake here insert placeholder redacted replace sample todo xxxx your".split()
)
# Keywords for production paths, where credentials are usually real, and test paths, where they usually are not.
PRODUCTION_PATH_WORDS = frozenset(
    "conf config credentials deploy env pem prod production secrets settings".split()
)
TEST_PATH_WORDS = frozenset(
    "doc docs example examples fixture fixtures lock mock mocks spec test tests".split()
)

_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PROXIMITY_WINDOW = 3
_ALPHABET_SIZE = 26


class Lexicon:
    """A dictionary of lower-case words and a character bigram model built from them."""

    def __init__(self, words: Iterable[str]):
        self.words = (
            frozenset(words) | SECRET_WORDS | IDENTIFIER_WORDS | PLACEHOLDER_WORDS
        )
        self._pairs = Counter(
            bigram for word in self.words for bigram in pairwise(word)
        )
        self._firsts = Counter(letter for word in self.words for letter in word[:-1])

    def coverage(self, text: str) -> float:
        """Return the fraction of characters covered by dictionary words, using the longest match at each position."""
        text, covered, last_end = text.lower(), 0, 0
        for start in range(len(text) - MIN_WORD_LETTERS + 1):
            for end in range(
                min(start + MAX_WORD_LETTERS, len(text)),
                max(start + MIN_WORD_LETTERS - 1, last_end),
                -1,
            ):
                if text[start:end] in self.words:
                    covered = covered + end - max(start, last_end)
                    last_end = end
                    break
        return covered / max(len(text), 1)

    def surprise(self, text: str) -> float:
        """Return the mean letter-bigram surprisal in bits, or the uniform baseline if there are no letter bigrams."""
        bigrams = [
            (prev, curr)
            for prev, curr in pairwise(text.lower())
            if prev.isalpha() and curr.isalpha()
        ]
        bits = [
            math.log2(
                (self._firsts[bigram[0]] + _ALPHABET_SIZE) / (self._pairs[bigram] + 1)
            )
            for bigram in bigrams
        ]
        return sum(bits) / len(bits) if bits else math.log2(_ALPHABET_SIZE)


def learn_lexicon(documents: DataFrame, size: int = 20_000) -> Lexicon:
    """Build a lexicon from the ``size`` most frequent words of 4 to 12 ASCII letters, breaking ties alphabetically."""
    batch_counts = map_slices(
        documents.select("text"), _count_words, "word string, uses long"
    )
    word_counts = stage(batch_counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    # Derive a frequency cutoff from the small histogram of counts, so each partition need not send its own top-k words.
    histogram = (
        word_counts.groupBy("uses")
        .count()
        .selectExpr("uses", "sum(count) OVER (ORDER BY uses DESC) AS words")
    )
    min_count = (
        histogram.filter(F.col("words") >= size).agg(F.max("uses")).first()[0] or 0
    )
    top_words = (
        word_counts.filter(F.col("uses") >= min_count)
        .orderBy(F.desc("uses"), "word")
        .limit(size)
        .collect()
    )
    release_materialized(word_counts)
    return Lexicon(row.word for row in top_words)


def extract_features(
    lexicon: Lexicon, value: str, before: str, after: str, path: str
) -> dict[str, float]:
    """Compute features for a candidate ``value``, given its ``path`` and the same-line text ``before`` and ``after``."""
    length = max(len(value), 1)
    char_classes = [_char_class(character) for character in value]
    preceding = _words(before)[-_PROXIMITY_WINDOW:]
    following = _words(after)[:_PROXIMITY_WINDOW]
    return {
        "length": len(value),
        "entropy": sum(
            count / length * math.log2(length / count)
            for count in Counter(value).values()
        ),
        **{
            f"{name}_share": char_classes.count(name) / length
            for name in ("digit", "upper", "lower", "other")
        },
        "kind_changes": sum(prev != curr for prev, curr in pairwise(char_classes))
        / length,
        "digit_changes": sum(
            (prev == "digit") != (curr == "digit")
            for prev, curr in pairwise(char_classes)
        )
        / length,
        "small_steps": sum(
            0 <= ord(curr) - ord(prev) <= 1 for prev, curr in pairwise(value)
        )
        / length,
        "letter_surprise": lexicon.surprise(value),
        "dictionary_coverage": lexicon.coverage(value),
        "holds_stand_in": any(word in value.lower() for word in PLACEHOLDER_WORDS),
        "live_path": not PRODUCTION_PATH_WORDS.isdisjoint(_words(path)),
        "test_path": not TEST_PATH_WORDS.isdisjoint(_words(path)),
        "is_assigned": before.rstrip(" \t\"'").endswith((":", "=")),
        "is_in_url": "://" in before and after.startswith("@"),
        "secret_word_before": _keyword_proximity(SECRET_WORDS, preceding),
        "identifier_word_before": _keyword_proximity(IDENTIFIER_WORDS, preceding),
        "stand_in_word_near": not PLACEHOLDER_WORDS.isdisjoint(preceding + following),
    }


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = Words.split(batch["text"], NOT_ALPHANUMERIC, lower=True)
    vocabulary = words.vocabulary.view(pa.large_string())
    lengths = pc.binary_length(vocabulary).to_numpy()
    is_word = pc.ascii_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
    is_word &= (lengths >= MIN_WORD_LETTERS) & (lengths <= MAX_WORD_LETTERS)
    return {"word": vocabulary.filter(is_word), "uses": np.bincount(words.ids)[is_word]}


def _char_class(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "other"


def _words(text: str) -> list[str]:
    return [word.lower() for word in _NAME_PARTS.findall(text)]


def _keyword_proximity(keywords: frozenset[str], preceding: list[str]) -> float:
    """Return the inverse word distance to the nearest preceding keyword (1 if adjacent), or 0 if there is none."""
    return next(
        (
            1 / distance
            for distance, word in enumerate(reversed(preceding), 1)
            if word in keywords
        ),
        0.0,
    )
