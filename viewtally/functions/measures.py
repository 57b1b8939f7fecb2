"""Unrounded measures shared across reports, aliased to their standard column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtally.functions.numbers import ratio_or_zero
from viewtally.schemas import NO_ADS, WITH_ADS

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600


def ad_seconds() -> Column:
    """Ad seconds per record. Null if either play time is null; may be negative."""
    return F.col(WITH_ADS) - F.col(NO_ADS)


def record_count() -> Column:
    """Row count, including duplicates."""
    return F.count("*").alias("record_count")


def content_start() -> Column:
    """Total playback starts."""
    return F.sum("num_views_started").alias("content_start")


def ad_units() -> Column:
    """Total ads watched, counting partial views as fractions."""
    return F.sum("ad_viewed").alias("ad_units")


def ad_minutes() -> Column:
    """Total minutes of ads watched."""
    return (F.sum("ad_time_watched") / SECONDS_PER_MINUTE).alias("ad_minutes")


def hours() -> Column:
    """Total hours played, including ads."""
    return (F.sum(WITH_ADS) / SECONDS_PER_HOUR).alias("hours")


def ad_minutes_per_hour() -> Column:
    """Ad minutes per hour played. Requires the ``ad_minutes`` and ``hours`` columns."""
    return ratio_or_zero("ad_minutes", "hours").alias("ad_minutes_per_hour")


def sums(*columns: str) -> list[Column]:
    """Sum each column, keeping its name so the result can be re-aggregated."""
    return [F.sum(column).alias(column) for column in columns]
