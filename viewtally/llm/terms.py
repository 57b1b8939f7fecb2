"""Bag-of-words text features: distinct terms, token count and topic."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from viewtally.llm.rows import TEXT_COL
from viewtally.llm.words import (
    ALPHANUMERIC,
    Words,
    to_list_array,
    distinct,
    hash_spans,
    mix64,
    apply_text_kernel,
    pre_tokenize,
)

# Shorter words are mostly stop words, which are common to all topics.
_CONTENT_WORD_BYTES = 6
_STEM_BYTES = 5


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every term, in ascending order of text index.

    Terms are lowercase alphanumeric tokens plus the stems of the longer ones. Stems let a model
    generalize to other forms of the words it was trained on.
    """
    words = _tokenize(texts)
    has_stem = words.ends - words.starts > _STEM_BYTES
    hashes = np.repeat(words.hashes(), 1 + has_stem)
    starts = words.starts[has_stem]
    stem_positions = (np.cumsum(1 + has_stem) - 1)[has_stem]
    hashes[stem_positions] = mix64(hash_spans(words.data, starts, starts + _STEM_BYTES))
    return hashes, np.repeat(words.owners(), 1 + has_stem)


def distinct_terms(text: Column | str) -> Column:
    """Return the hashes of a text's distinct terms."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        hashes, text_indices = hash_terms(texts)
        ends = np.searchsorted(text_indices, np.arange(len(texts)), side="right")
        return to_list_array(
            [distinct(term_hashes) for term_hashes in np.split(hashes, ends)[:-1]]
        )

    return apply_text_kernel(extract_terms, "array<long>", text)


def with_tokens_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add approximate ``n_tokens`` (word count) and ``topic`` columns, for tables that lack them.

    Content words are hashed into ``n_topics`` buckets, and a text's topic is its most frequent
    bucket (the lowest on ties), so texts dominated by the same words share a topic. The topic is
    null if a text is null, empty or has no content words. Existing columns with these names are
    replaced.
    """

    def compute_features(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        is_content = words.ends - words.starts >= _CONTENT_WORD_BYTES
        flat_indices = words.owners() * n_topics + (
            words.hashes() % np.uint64(n_topics)
        ).view(np.int64)
        topic_counts = np.bincount(
            flat_indices[is_content], minlength=len(texts) * n_topics
        ).reshape(-1, n_topics)
        topic = pa.array(topic_counts.argmax(axis=1), mask=~topic_counts.any(axis=1))
        return pa.record_batch(
            {"n_tokens": words.counts(), "topic": topic}
        ).to_struct_array()

    features = apply_text_kernel(
        compute_features, "n_tokens long, topic long", TEXT_COL
    )
    return docs.withColumns(
        {"n_tokens": features["n_tokens"], "topic": features["topic"]}
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(pre_tokenize(texts)), ALPHANUMERIC)
