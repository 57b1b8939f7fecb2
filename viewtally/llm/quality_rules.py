"""Quality rules: two fixed thresholds, plus robust outlier detection per language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.mcd import chi_square_quantile, fit_mcd, squared_mahalanobis_distance
from viewtally.llm.rows import (
    CONTENT_HASH_COL,
    ID_COL,
    TEXT_COL,
    content_hash,
    drop_matching_rows,
)
from viewtally.llm.text_statistics import COUNTS, FEATURES, feature_vector, text_counts
from viewtally.sources import materialize


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text needs at least ``min_words`` words, with at most ``max_repeat_percent`` in repeated runs.
    It must also lie within the ``confidence`` ellipsoid of its peer group: the texts that pass
    these thresholds and match it on all ``peer_columns``. A group with fewer than ``min_peers``
    distinct texts is widened by dropping the last column, repeatedly, up to the whole corpus.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    confidence: float = 0.9999
    peer_columns: tuple[str, ...] = ("lang", "source")
    min_peers: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``content_hash``, text counts and quality check results.

    ``base_failed`` is true if the text violates a fixed threshold. ``distance`` is the Mahalanobis
    distance of its features from the minimum covariance determinant estimate of its ``n_peers``
    peers. ``kept`` is true if the text passes both thresholds and is not an outlier.

    A null or empty text has counts of 0 and fails; long texts are not truncated. Null is a valid
    language, source or id. Duplicate texts and rows get the same result and count once in the
    estimates. The distance threshold is inclusive. If no text passes the fixed thresholds, the
    distances are null. Empty input returns no rows. Other columns are ignored.
    """
    stats = materialize(
        docs.select(
            ID_COL,
            content_hash(TEXT_COL, *rules.peer_columns).alias(CONTENT_HASH_COL),
            _peer_groups(rules).alias("groups"),
            text_counts(TEXT_COL).alias("counts"),
        ).select(ID_COL, CONTENT_HASH_COL, "groups", "counts.*")
    )
    word_count = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    stats = stats.withColumns(
        {
            "base_failed": (word_count < rules.min_words) | is_repetitive,
            "x": feature_vector(),
        }
    )
    passing = stats.filter(~F.col("base_failed"))
    peers = materialize(passing.select(CONTENT_HASH_COL, "groups", "x").distinct())
    models = fit_mcd(
        peers.select(F.explode("groups").alias("group"), "x"),
        [feature.tolerance for feature in FEATURES.values()],
    )
    scored = _with_closest_model(stats, models, rules).withColumn(
        "distance", F.sqrt(squared_mahalanobis_distance(len(FEATURES)))
    )
    is_inlier = (
        F.col("distance") <= chi_square_quantile(rules.confidence, len(FEATURES)) ** 0.5
    )
    return scored.select(
        ID_COL,
        CONTENT_HASH_COL,
        *COUNTS,
        "base_failed",
        (~F.col("base_failed") & is_inlier).alias("kept"),
        F.round("distance", 4).alias("distance"),
        F.zeroifnull("model.points").alias("n_peers"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    rejected = materialize(
        evaluate_quality(docs, rules)
        .filter(~F.col("kept"))
        .select(ID_COL, CONTENT_HASH_COL)
    )
    return drop_matching_rows(docs, rejected, [TEXT_COL, *rules.peer_columns])


def _peer_groups(rules: QualityRules) -> Column:
    """Return a row's peer group keys, from the whole corpus to the most specific group."""
    levels = range(len(rules.peer_columns) + 1)
    return F.array(
        *[content_hash(F.lit(level), *rules.peer_columns[:level]) for level in levels]
    )


def _with_closest_model(
    df: DataFrame, models: DataFrame, rules: QualityRules
) -> DataFrame:
    model_cols = [f"model_{level}" for level in range(len(rules.peer_columns) + 1)]
    for level, name in enumerate(model_cols):
        keyed = df.withColumn("group", F.col("groups")[level])
        df = keyed.join(models.withColumnRenamed("model", name), "group", "left")
    eligible_models = [
        F.when(F.col(name)["points"] >= rules.min_peers, F.col(name))
        for name in model_cols
    ]
    return df.withColumn("model", F.coalesce(*reversed(eligible_models), model_cols[0]))
