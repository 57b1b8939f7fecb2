"""Word, line and character counts for a text, and the features derived from them."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtally.llm.words import (
    Words,
    build_byte_mask,
    hash_spans,
    hash_windows,
    apply_text_kernel,
    salt_hashes,
    window_starts,
)

_REPEAT_WINDOW = 8

_CHARACTER_CLASSES = {
    "n_symbols": build_byte_mask("#*$%&|<>"),
    "n_punctuation": build_byte_mask("!\"'(),.:;?"),
    "n_capitals": build_byte_mask(string.ascii_uppercase),
    "n_digits": build_byte_mask(string.digits),
}

COUNTS = (
    "n_words",
    "word_chars",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    *_CHARACTER_CLASSES,
)


class Feature(NamedTuple):
    """A SQL expression over the counts, and the deviation that is always tolerated for it."""

    sql: str
    tolerance: float


def _sqrt_ratio_sql(numerator: str, denominator: str, prior: int) -> str:
    """Build ratio SQL. The square root stabilises variance and the prior smooths short texts."""
    return f"sqrt({numerator} / ({denominator} + {prior}))"


FEATURES = {
    "word_length": Feature("ln((word_chars + 100) / (n_words + 20))", 0.10),
    "symbols": Feature(_sqrt_ratio_sql("n_symbols", "word_chars", 100), 0.03),
    "punctuation": Feature(_sqrt_ratio_sql("n_punctuation", "word_chars", 100), 0.04),
    "capitals": Feature(_sqrt_ratio_sql("n_capitals", "word_chars", 100), 0.06),
    "digits": Feature(_sqrt_ratio_sql("n_digits", "word_chars", 500), 0.10),
    "repeated_lines": Feature(_sqrt_ratio_sql("n_dup_lines", "n_lines", 5), 0.15),
    "repeated_words": Feature(_sqrt_ratio_sql("n_repeat_words", "n_words", 20), 0.15),
    "variety": Feature("ln(n_distinct_words + 2) / ln(n_words + 2)", 0.04),
}


def text_counts(text: Column | str) -> Column:
    """Return a struct of the ``COUNTS``. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words in
    repeated 8-grams, including the first occurrence. All counts are 0 for null text.
    """
    return apply_text_kernel(_count, ", ".join(f"{name} long" for name in COUNTS), text)


def feature_vector() -> Column:
    """Return the ``FEATURES`` as an array. Requires the ``COUNTS`` as top-level columns."""
    return F.expr(f"array({', '.join(feature.sql for feature in FEATURES.values())})")


def _count(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    hashes, doc_idx = words.hashes(), words.owners()

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_bounds))

    def count_by_doc(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    line_doc_idx, line_hashes = _hash_lines(words, doc_idx)
    continuation_bytes = count_bytes(words.data >> 6 == 0b10)
    counts = {
        "n_words": words.counts(),
        "word_chars": count_by_doc(doc_idx, words.ends - words.starts)
        - continuation_bytes,
        "n_dup_lines": count_by_doc(
            line_doc_idx[_find_duplicate_pairs(line_hashes, line_doc_idx)[1]]
        ),
        "n_repeat_words": count_by_doc(doc_idx[_repeated_window_mask(hashes, doc_idx)]),
        "n_lines": count_by_doc(line_doc_idx),
        "n_distinct_words": words.counts()
        - count_by_doc(doc_idx[_find_duplicate_pairs(hashes, doc_idx)[1]]),
        **{
            name: count_bytes(mask.take(words.data))
            for name, mask in _CHARACTER_CLASSES.items()
        },
    }
    return pa.record_batch(counts).to_struct_array()


def _hash_lines(words: Words, doc_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends + 1])[:-1]
    first_word = np.searchsorted(words.starts, starts)
    has_word = np.searchsorted(words.starts, ends) > first_word
    return doc_idx[first_word[has_word]], hash_spans(
        words.data, starts[has_word], ends[has_word]
    )


def _find_duplicate_pairs(
    hashes: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of duplicate hashes within each text; k occurrences give k - 1 pairs."""
    keys = salt_hashes(hashes, doc_idx)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicate_idx], order[duplicate_idx + 1]


def _repeated_window_mask(hashes: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    starts = window_starts(doc_idx, _REPEAT_WINDOW)
    pairs = _find_duplicate_pairs(
        hash_windows(hashes, _REPEAT_WINDOW)[starts], doc_idx[starts]
    )
    repeated_starts = starts[np.concatenate(pairs)]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return is_repeated
