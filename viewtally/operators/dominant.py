"""Selection of each title's dominant content type by hours watched.

Plays of one title are tagged inconsistently, so a title appears under several content types.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.measures import record_count
from viewtally.operators.cells import TITLE_KEYS, round_cells, shown_hours, title_sums
from viewtally.operators.joins import join_dimension
from viewtally.schemas import TITLE, WITH_ADS
from viewtally.sources import materialize

TITLE_LABEL = [TITLE, "content_type"]


def label_totals(facts: DataFrame) -> DataFrame:
    """Aggregate record count and rounded hours by title and lowercase label. Supports streaming."""
    return facts.groupBy(TITLE, F.lower("content_types").alias("content_types")).agg(
        record_count(), shown_hours(F.sum(WITH_ADS)).alias("hours_watched")
    )


def rank_labels(totals: DataFrame) -> DataFrame:
    """Add ``label_rank``, a dense rank per title by rounded hours descending, with nulls last."""
    window = Window.partitionBy(TITLE).orderBy(F.desc_nulls_last("hours_watched"))
    return totals.withColumn("label_rank", F.dense_rank().over(window))


def dominant_labels(totals: DataFrame) -> DataFrame:
    """Return the top labels of each non-null title. Null labels are ranked but never returned."""
    ranked = rank_labels(totals.filter(F.col(TITLE).isNotNull()))
    is_dominant = (F.col("label_rank") == 1) & F.col("content_types").isNotNull()
    return ranked.filter(is_dominant).drop("label_rank")


def build_title_cells(facts: DataFrame) -> DataFrame:
    """Roll facts up into the title dashboard, scanning them once and joining only aggregates."""
    sums = materialize(title_sums(facts))
    return build_dominant_cells(sums, get_dominant_labels(sums))


def get_dominant_labels(sums: DataFrame) -> DataFrame:
    """Materialize each title's dominant ``content_type`` values, given all its ``title_sums``."""
    totals = sums.groupBy(TITLE, F.col("content_type").alias("content_types")).agg(
        shown_hours(F.sum("played_seconds")).alias("hours_watched")
    )
    return materialize(dominant_labels(totals).drop("hours_watched").toDF(*TITLE_LABEL))


def build_dominant_cells(sums: DataFrame, top_labels: DataFrame) -> DataFrame:
    """Filter ``title_sums`` to the labels from ``get_dominant_labels`` and round the measures."""
    return round_cells(
        join_dimension(sums, top_labels, TITLE_LABEL, "left_semi"), TITLE_KEYS
    )
