"""Approximate reports that use bounded-size sketches to avoid shuffling every account or value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.dates import month_start, week_start
from viewtally.functions.measures import ad_units, record_count, sums
from viewtally.operators.viewing import on_demand
from viewtally.schemas import ACCOUNT, DAY, TITLE
from viewtally.sources import Warehouse, read_table

# 2**14 HyperLogLog (HLL) registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REACH_SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000

# A title's count error is at most about 3.5 / _TRACKED_TITLES of the device class's records.
_TRACKED_TITLES = 8192


def approx_title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each title's ad reach (distinct accounts) and frequency (ads per account)."""
    return (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .filter((F.col("ad_viewed") > 0) & F.col(TITLE).isNotNull())
        .groupBy(TITLE)
        .agg(ad_units(), F.hll_sketch_estimate(_audience_sketch()).alias("reach"))
        .withColumn("frequency", F.col("ad_units") / F.col("reach"))
    )


def approx_reach_from_daily_summaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store an HLL audience sketch per day and device class, and merge them for longer periods.

    Writes the sketches to ``daily_audiences``. Returns reach by week, by month and overall.
    """
    daily_sketches = (
        read_table(spark, data_dir, "fact_history")
        .filter(F.col(ACCOUNT).isNotNull())
        .groupBy(DAY, "devices")
        .agg(record_count(), _audience_sketch().alias("audience"))
    )
    sketch_table = (
        Warehouse(spark, out_dir).table("daily_audiences").replace(daily_sketches)
    )
    return reach_by_period(sketch_table.read())


def reach_by_period(daily_audiences: DataFrame) -> DataFrame:
    """Merge daily sketches into reach per period, counting accounts seen on several days once."""
    periods = F.create_map(
        *(F.lit("week"), week_start(DAY)),
        *(F.lit("month"), month_start(DAY)),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        daily_audiences.select("*", F.explode(periods).alias("period", "period_start"))
        .groupBy("period", "period_start", "devices")
        .agg(
            *sums("record_count"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("reach"),
        )
    )


def approx_ad_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of the seconds watched per ad break, by content type and pod."""
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "ad_time_watched", list(levels.values()), _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "fact_history")
        .filter(F.col("ad_time_watched") > 0)
        .groupBy(F.lower("content_types").alias("content_types"), "ad_pod_name")
        .agg(
            F.count("*").alias("break_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(levels)],
        )
    )


def approx_heavy_titles(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Estimate record counts for the titles with at least ``share`` of a device class's records.

    The threshold is lowered by 25% so that sketch error cannot cause false negatives. Titles just
    under ``share`` may therefore be included too.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    threshold = 0.75 * share
    k = int(1 / threshold) + 1
    max_items_tracked = max(_TRACKED_TITLES, 32 * k)
    top_titles = F.call_function(
        "approx_top_k", F.col(TITLE), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .filter(F.col(TITLE).isNotNull())
        .groupBy("devices")
        .agg(F.count("*").alias("class_records"), top_titles.alias("heaviest"))
        .select(
            "devices",
            "class_records",
            F.inline("heaviest").alias(TITLE, "estimated_records"),
        )
        .filter(F.col("estimated_records") >= threshold * F.col("class_records"))
        .select("devices", TITLE, "class_records", "estimated_records")
    )


def _audience_sketch() -> Column:
    # Hash the ID first: the sketch ignores empty strings, but an empty ID is a valid account.
    return F.hll_sketch_agg(F.xxhash64(ACCOUNT), _REACH_SKETCH_BITS)
