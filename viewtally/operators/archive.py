"""Aggregates without account IDs that can replace facts as input to both dashboard tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.measures import record_count
from viewtally.schemas import DAY, TITLE, WITH_ADS

ARCHIVE_KEYS = (
    DAY,
    "account_entitlement",
    "week",
    TITLE,
    "set_duration",
    "devices",
    "primary_genre",
    "content_types",
    "ad_pod_name",
)

_ARCHIVE_MEASURE_SOURCES = {
    "content_start": "num_views_started",
    "ad_units": "ad_viewed",
    "ad_seconds": "ad_time_watched",
    "played_seconds": WITH_ADS,
}


def aggregate_for_archive(facts: DataFrame) -> DataFrame:
    """Sum facts by every dashboard dimension, without normalizing keys or rounding measures."""
    totals = [
        F.sum(column).alias(name) for name, column in _ARCHIVE_MEASURE_SOURCES.items()
    ]
    return facts.groupBy(*ARCHIVE_KEYS).agg(record_count(), *totals)


def totals_to_facts(totals: DataFrame) -> DataFrame:
    """Rename archived measures to their fact columns, so they roll up like the original facts."""
    return totals.select(
        *ARCHIVE_KEYS,
        *[
            F.col(name).alias(source)
            for name, source in _ARCHIVE_MEASURE_SOURCES.items()
        ]
    )
