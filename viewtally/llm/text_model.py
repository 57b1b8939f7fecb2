"""Ordinal regression on text terms, trained on a bounded sample of labelled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.ordinal import CooMatrix, fit_cumulative_link
from viewtally.llm.rows import ID_COL, TEXT_COL, content_hash
from viewtally.llm.terms import distinct_terms, hash_terms
from viewtally.llm.words import distinct, apply_text_kernel
from viewtally.sources import materialize


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on up to ``max_examples`` hash-sampled ids and ``max_terms`` terms.

    A term is selected if its G statistic against the label is at least ``min_evidence``; the default
    gives about one false positive per 10,000 terms. ``penalty`` is the ridge penalty on the weights.
    """

    max_examples: int = 30_000
    max_terms: int = 2_000
    min_evidence: float = 15.0
    penalty: float = 0.1


@dataclass(frozen=True)
class TextModel:
    """Fitted weights for term presence and dense features, and the thresholds between grades."""

    terms: np.ndarray
    term_weights: np.ndarray
    feature_weights: list[float]
    thresholds: list[float]
    examples_by_grade: list[int]

    def term_score(self, text: Column | str) -> Column:
        """Sum the weights of the distinct terms in the full text."""
        vocabulary = self.terms.view(np.uint64)
        weights = self.term_weights

        def score_batch(texts: pa.Array) -> pa.Array:
            terms, doc_idx = hash_terms(texts)
            term_idx = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
            flat_idx = distinct((doc_idx * len(vocabulary) + term_idx)[term_idx >= 0])
            doc_idx, term_idx = np.divmod(flat_idx, max(len(vocabulary), 1))
            return pa.array(
                np.bincount(doc_idx, weights[term_idx], len(texts)), pa.float64()
            )

        return apply_text_kernel(score_batch, "double", text)

    def feature_score(self, features: Column) -> Column:
        """Return the weighted sum of an array of dense features."""
        return sum(
            (features[i] * w for i, w in enumerate(self.feature_weights)), F.lit(0.0)
        )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, training: TrainingConfig
) -> DataFrame:
    """Sample training documents, returning the ``example`` key, ``grade``, ``text`` and ``terms``.

    Labels that are null, negative or missing an id are dropped. If an id has several labels, the
    highest is used. Examples are deduplicated by text and grade.
    """
    sampled_labels = (
        labels.select(ID_COL, F.col(label_col).cast("int").alias("grade"))
        .filter(F.isnotnull(ID_COL) & (F.col("grade") >= 0))
        .groupBy(ID_COL)
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64(ID_COL), ID_COL)
        .limit(training.max_examples)
    )
    texts = docs.select(ID_COL, TEXT_COL).join(F.broadcast(sampled_labels), ID_COL)
    examples = texts.select(
        content_hash(TEXT_COL, "grade").alias("example"), "grade", TEXT_COL
    )
    return examples.dropDuplicates(["example"]).withColumn(
        "terms", distinct_terms(TEXT_COL)
    )


def select_informative_terms(
    examples: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Return each ``term`` selected by G-test and its ``lift``, the log odds ratio of grade > 0."""
    is_positive = F.col("grade") > 0
    n_positive, n_total = examples.select(F.count_if(is_positive), F.count("*")).first()
    term_counts = (
        examples.select("grade", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count_if(is_positive).alias("raised"),
            F.count_if(~is_positive).alias("plain"),
        )
    )

    def entropy(*counts: Column) -> Column:
        return sum(
            F.when(n > 0, -n * F.log(n / sum(counts))).otherwise(0.0) for n in counts
        )

    with_term = (F.col("raised"), F.col("plain"))
    without_term = (n_positive - with_term[0], n_total - n_positive - with_term[1])
    label_entropy = entropy(F.lit(n_positive), F.lit(n_total - n_positive))
    g_statistic = 2 * (label_entropy - entropy(*with_term) - entropy(*without_term))
    odds = [(pos + 0.5) / (neg + 0.5) for pos, neg in (with_term, without_term)]
    return materialize(
        term_counts.filter(g_statistic >= training.min_evidence)
        .orderBy(F.desc(g_statistic), "term")
        .limit(training.max_terms)
        .select("term", F.log(odds[0] / odds[1]).alias("lift"))
    )


def term_occurrences(examples: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per ``example`` and matching term from ``select_informative_terms``."""
    example_terms = examples.select("example", F.explode("terms").alias("term"))
    return example_terms.join(F.broadcast(vocabulary), "term")


def fit_text_model(
    examples: DataFrame, vocabulary: DataFrame, n_grades: int, training: TrainingConfig
) -> TextModel:
    """Fit a cumulative-link model on the examples' terms and optional ``features`` column.

    Grades are capped at ``n_grades - 1``.
    """
    features = F.col("features") if "features" in examples.columns else F.array()
    labelled = examples.select(
        "example", "grade", features.cast("array<double>").alias("features")
    )
    labelled = labelled.toArrow().sort_by("example")
    occurrences = (
        term_occurrences(examples, vocabulary).select("example", "term").toArrow()
    )
    occurrences = occurrences.sort_by([("example", "ascending"), ("term", "ascending")])

    grades = np.minimum(labelled["grade"].to_numpy(), n_grades - 1)
    terms, columns = np.unique(occurrences["term"].to_numpy(), return_inverse=True)
    rows = np.searchsorted(
        labelled["example"].to_numpy(), occurrences["example"].to_numpy()
    )
    dense = np.array(labelled["features"].to_pylist(), ndmin=2)
    dense_rows, dense_columns = np.nonzero(dense)
    design_matrix = CooMatrix(
        np.concatenate([rows, dense_rows]),
        np.concatenate([columns, len(terms) + dense_columns]),
        np.concatenate([np.ones(len(rows)), dense[dense_rows, dense_columns]]),
    )
    weights, thresholds = fit_cumulative_link(
        design_matrix, len(terms) + dense.shape[1], grades, n_grades, training.penalty
    )
    return TextModel(
        terms,
        weights[: len(terms)],
        weights[len(terms) :].tolist(),
        thresholds.tolist(),
        np.bincount(grades, minlength=n_grades).tolist(),
    )
