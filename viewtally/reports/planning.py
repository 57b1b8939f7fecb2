"""Ad sales planning reports: ad rate change decomposition and title selection by reach."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.dates import month_start
from viewtally.functions.measures import SECONDS_PER_MINUTE
from viewtally.functions.numbers import is_positive
from viewtally.operators.viewing import on_demand
from viewtally.schemas import ACCOUNT, DAY, TITLE, WITH_ADS
from viewtally.sources import materialize, read_table

_SEGMENT_KEYS = ("account_entitlement", "devices", "content_types")

_PLAN_SCHEMA = (
    f"pick_rank int, {TITLE} string, account_count long, new_accounts long, total_accounts long,"
    " reach_share double"
)


def ad_rate_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month change in ad minutes per hour into mix and rate effects.

    For each tier, device class and content type, ``rate_effect`` is the rate change times the mean
    share of play time, and ``mix_effect`` is the share change times the mean rate. A month's
    effects sum to the overall rate change. A segment missing from one month has share 0 in that
    month, and its rate is assumed unchanged.
    """
    played = F.col("played")
    month_window = Window.partitionBy("month_start")
    segments_df = (
        read_table(spark, data_dir, "fact_history")
        .withColumn("content_types", F.lower("content_types"))
        .groupBy(month_start(DAY).alias("month_start"), *_SEGMENT_KEYS)
        .agg(
            F.zeroifnull(F.sum("ad_time_watched")).alias("ads"),
            F.sum(WITH_ADS).alias("played"),
        )
        .filter(is_positive(played))
        .withColumns(
            {
                "share": played / F.sum(played).over(month_window),
                "rate": SECONDS_PER_MINUTE * F.col("ads") / played,
            }
        )
    )
    # Explode each segment-month into two rows: its own month, and the next month's baseline.
    month_pairs_df = (
        segments_df.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(
            F.add_months("month_start", "age").alias("month_start"), *_SEGMENT_KEYS
        )
        .agg(
            *[
                F.max(F.when(F.col("age") == lag, F.col(measure))).alias(
                    f"{prefix}{measure}"
                )
                for measure in ("share", "rate")
                for lag, prefix in ((1, "previous_"), (0, ""))
            ]
        )
    )
    has_both_months = (
        F.least(*[F.count(c).over(month_window) for c in ("share", "previous_share")])
        > 0
    )
    share = F.zeroifnull("share")
    previous_share = F.zeroifnull("previous_share")
    rate = F.coalesce("rate", "previous_rate")
    previous_rate = F.coalesce("previous_rate", "rate")
    return (
        month_pairs_df.withColumn("is_comparable", has_both_months)
        .filter("is_comparable")
        .select(
            "month_start",
            *_SEGMENT_KEYS,
            previous_share.alias("previous_share"),
            share.alias("share"),
            previous_rate.alias("previous_rate"),
            rate.alias("rate"),
            ((rate - previous_rate) * (share + previous_share) / 2).alias(
                "rate_effect"
            ),
            ((share - previous_share) * (rate + previous_rate) / 2).alias("mix_effect"),
        )
    )


def title_reach_plan(
    spark: SparkSession, data_dir: str, *, picks: int = 20
) -> DataFrame:
    """Select campaign titles by highest incremental reach (greedy maximum coverage).

    A title's audience is the accounts that saw ads in it. Ties are broken by title in code point
    order, and selection stops early once all accounts are reached. Each iteration removes the
    reached accounts, so later ones scan less data; only one row per pick is collected.
    """
    audiences_df = unreached_df = materialize(
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .filter((F.col("ad_viewed") > 0) & (F.col(TITLE) != ""))
        .select(TITLE, ACCOUNT)
        .distinct()
    )
    reach_gains: dict[str, int] = {}
    while len(reach_gains) < picks:
        top_row = (
            unreached_df.groupBy(TITLE).count().orderBy(F.desc("count"), TITLE).first()
        )
        if top_row is None:
            break
        reach_gains[top_row[TITLE]] = top_row["count"]
        if len(reach_gains) < picks:
            reached_df = unreached_df.filter(F.col(TITLE) == top_row[TITLE]).select(
                ACCOUNT
            )
            unreached_df = materialize(
                unreached_df.join(reached_df, ACCOUNT, "left_anti")
            )

    audience_sizes = dict(
        audiences_df.filter(F.col(TITLE).isin(list(reach_gains)))
        .groupBy(TITLE)
        .count()
        .collect()
    )
    max_reach = audiences_df.select(ACCOUNT).distinct().count()
    total_reach = 0
    plan_rows = []
    for rank, (title, gain) in enumerate(reach_gains.items(), start=1):
        total_reach += gain
        plan_rows.append(
            (
                rank,
                title,
                audience_sizes[title],
                gain,
                total_reach,
                total_reach / max_reach,
            )
        )
    return spark.createDataFrame(plan_rows, _PLAN_SCHEMA)
