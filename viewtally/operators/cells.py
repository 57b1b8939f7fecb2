"""Dashboard cells: facts aggregated by the dashboard dimensions and rounded for display."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.dates import sunday_week
from viewtally.functions.labels import canonical_spelling
from viewtally.functions.measures import SECONDS_PER_HOUR, SECONDS_PER_MINUTE
from viewtally.functions.numbers import decimal_ratio, round_half_up
from viewtally.functions.text import trim_white_space
from viewtally.schemas import DAY, NO_ADS, TITLE, WITH_ADS


class HoursBasis(Enum):
    """The play time column used for ``hours_watched``. The two bases are not comparable."""

    WITH_ADS = WITH_ADS
    NO_ADS = NO_ADS


DAILY_KEYS = (
    DAY,
    "account_entitlement",
    "week",
    "set_duration",
    "devices",
    "primary_genre",
    "content_types",
    "ad_pod_name",
)
AD_LENGTH_KEYS = (
    DAY,
    "account_entitlement",
    "week",
    "devices",
    "primary_genre",
    "content_types",
    "silver_ad_duration",
    "ad_pod_name",
)
TITLE_KEYS = (
    DAY,
    "account_entitlement",
    "week",
    TITLE,
    "set_duration",
    "devices",
    "primary_genre",
    "content_type",
    "ad_pod_name",
)
MEASURES = ("content_start", "ad_unit", "ad_minutes_watched", "hours_watched")


def build_daily_cells(
    facts: DataFrame, hours_basis: HoursBasis = HoursBasis.WITH_ADS
) -> DataFrame:
    """Roll facts up into the rows of the daily dashboard table."""
    return round_cells(build_daily_sums(facts, hours_basis), DAILY_KEYS)


def build_daily_sums(
    facts: DataFrame, hours_basis: HoursBasis = HoursBasis.WITH_ADS
) -> DataFrame:
    """Return the unrounded daily cells, with ``week`` recomputed from the date."""
    return sum_cells(
        facts.withColumn("week", sunday_week(DAY)), DAILY_KEYS, hours_basis
    )


def build_cells_with_both_hours_bases(facts: DataFrame) -> DataFrame:
    """Return the daily cells plus ``hours_less_ads``, the hours as a backfill computes them."""
    hours_less_ads = shown_hours(F.sum(NO_ADS)).alias("hours_less_ads")
    sums = sum_cells(
        facts.withColumn("week", sunday_week(DAY)), DAILY_KEYS, further=[hours_less_ads]
    )
    return round_cells(sums, [*DAILY_KEYS, "hours_less_ads"])


def title_sums(facts: DataFrame) -> DataFrame:
    """Sum facts with a non-null title by ``TITLE_KEYS``, normalizing content type spellings."""
    normalized = facts.withColumn(
        "content_type", canonical_spelling(F.col("content_types"))
    )
    return sum_cells(normalized.filter(F.col(TITLE).isNotNull()), TITLE_KEYS)


def sum_cells(
    facts: DataFrame,
    keys: Sequence[str],
    hours_basis: HoursBasis = HoursBasis.WITH_ADS,
    weight: Column | None = None,
    further: Sequence[Column] = (),
) -> DataFrame:
    """Sum facts by ``keys`` after trimming the genre. Unlike rounded cells, sums are additive."""

    def sum_measure(column: str) -> Column:
        return F.sum(column if weight is None else F.col(column) * weight)

    return (
        facts.withColumn("primary_genre", trim_white_space("primary_genre"))
        .groupBy(*keys)
        .agg(
            sum_measure("num_views_started").alias("content_start"),
            sum_measure("ad_viewed").alias("ads"),
            sum_measure("ad_time_watched").alias("ad_seconds"),
            sum_measure(hours_basis.value).alias("played_seconds"),
            *further,
        )
    )


def round_cells(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert the result of ``sum_cells`` into the four displayed measures."""
    return sums.select(
        *keys,
        "content_start",
        round_half_up(F.col("ads")).alias("ad_unit"),
        shown_minutes(F.col("ad_seconds")).alias("ad_minutes_watched"),
        shown_hours(F.col("played_seconds")).alias("hours_watched"),
    )


def shown_minutes(seconds: Column) -> Column:
    """Convert seconds to whole minutes, rounded for dashboard display."""
    return round_half_up(seconds, per=SECONDS_PER_MINUTE)


def shown_hours(seconds: Column) -> Column:
    """Convert seconds to hours, rounded to 2 decimals for dashboard display."""
    return round_half_up(seconds, per=SECONDS_PER_HOUR, decimals=2)


def with_hourly_rates(cells: DataFrame) -> DataFrame:
    """Add ads and ad minutes per hour, using the rounded measures so that the figures reconcile."""
    return cells.withColumns(
        {
            f"{measure}_per_hour": decimal_ratio(F.col(measure), F.col("hours_watched"))
            for measure in ("ad_unit", "ad_minutes_watched")
        }
    )


def deduplicate_cells(cells: DataFrame) -> DataFrame:
    """Deduplicate to one row per cell, recording the original row count as ``load_count``.

    Keeps the row with the most hours, which prefers a main build over a backfill.
    """
    sort_key = F.struct(
        "hours_watched", "content_start", "ad_unit", "ad_minutes_watched"
    )
    return (
        cells.groupBy(*DAILY_KEYS)
        .agg(F.max(sort_key).alias("kept"), F.count("*").alias("load_count"))
        .select(*DAILY_KEYS, *[f"kept.{measure}" for measure in MEASURES], "load_count")
    )
