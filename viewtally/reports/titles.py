"""Title-level reports: rankings, launch curves, audience overlap and franchise groupings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.dates import week_start
from viewtally.functions.measures import (
    SECONDS_PER_MINUTE,
    ad_units,
    hours,
    record_count,
    sums,
)
from viewtally.functions.numbers import round_float_noise, ratio_or_null
from viewtally.operators.components import connected_components
from viewtally.operators.joins import join_dimension
from viewtally.operators.lookups import normalize_duration_lookup, get_program_days
from viewtally.operators.overlap import count_shared_members
from viewtally.operators.tiers import filter_by_tier
from viewtally.operators.viewing import on_demand
from viewtally.schemas import ACCOUNT, DAY, TITLE, WITH_ADS
from viewtally.sources import materialize, read_table


def top_tv_titles_premium(
    spark: SparkSession, data_dir: str, *, top: int = 100
) -> DataFrame:
    """Rank the top TV titles by distinct Premium viewers, as candidates for the duration lookup."""
    tv_df = on_demand(read_table(spark, data_dir, "viewing_records")).filter(
        (F.lower("display_primary_genre") == "tv") & F.col(TITLE).isNotNull()
    )
    durations_df = normalize_duration_lookup(
        read_table(spark, data_dir, "title_durations")
    )
    sort_cols = (F.desc("account_count"), F.asc(TITLE))
    return (
        filter_by_tier(tv_df, read_table(spark, data_dir, "account_days"))
        .groupBy(TITLE)
        .agg(F.count_distinct(ACCOUNT).alias("account_count"), hours())
        .orderBy(*sort_cols)
        .limit(top)
        .withColumn("title_rank", F.row_number().over(Window.orderBy(*sort_cols)))
        .join(
            durations_df.select(TITLE, F.lit(True).alias("in_lookup")).distinct(),
            TITLE,
            "left",
        )
        .fillna({"in_lookup": False})
        .select("title_rank", TITLE, "account_count", "hours", "in_lookup")
    )


def weekly_top_titles(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the top titles by ad time for each week and device class, including ties."""
    facts_df = (
        read_table(spark, data_dir, "fact_history")
        .filter(F.col(TITLE).isNotNull() & F.col("ad_time_watched").isNotNull())
        .withColumn("week_start", week_start(DAY))
    )
    group_keys = ("week_start", "devices")
    titles_df = facts_df.groupBy(*group_keys, TITLE).agg(
        F.sum("ad_time_watched").alias("seconds")
    )
    totals_df = (
        titles_df.groupBy(*group_keys)
        .agg(F.sum("seconds").alias("chart_seconds"))
        .select(F.struct(*group_keys).alias("chart"), "chart_seconds")
    )
    # With rank as the only window function, Spark pushes the top-N limit below the shuffle.
    window = Window.partitionBy(*group_keys).orderBy(
        round_float_noise(F.col("seconds")).desc()
    )
    return (
        titles_df.withColumn("title_rank", F.rank().over(window))
        .filter(F.col("title_rank") <= top)
        .join(totals_df, F.struct(*group_keys) == F.col("chart"))
        .select(
            *group_keys,
            TITLE,
            "title_rank",
            (F.col("seconds") / SECONDS_PER_MINUTE).alias("ad_minutes"),
            ratio_or_null("seconds", "chart_seconds").alias("minute_share"),
        )
    )


def originals_launch_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each original's weekly audience, new viewers and ads since its first report date."""
    launches_df = (
        get_program_days(read_table(spark, data_dir, "original_programs"))
        .groupBy(TITLE)
        .agg(F.min("base_date").alias("launch"))
    )
    viewing_df = on_demand(read_table(spark, data_dir, "viewing_records"))
    launch_week = (F.datediff(DAY, "launch") / 7).cast("int").alias("launch_week")
    first_week = F.min("launch_week").over(Window.partitionBy("program", ACCOUNT))
    cumulative_window = Window.partitionBy("program").orderBy("launch_week")
    return (
        join_dimension(viewing_df, launches_df, [TITLE])
        .filter(F.col(DAY) >= F.col("launch"))
        .groupBy(F.col(TITLE).alias("program"), ACCOUNT, launch_week)
        .agg(*sums("ad_viewed", WITH_ADS))
        .withColumn("is_new", F.col("launch_week") == first_week)
        .groupBy("program", "launch_week")
        .agg(
            F.count("*").alias("account_count"),
            F.count_if("is_new").alias("new_accounts"),
            F.sum(F.count_if("is_new")).over(cumulative_window).alias("total_accounts"),
            ad_units(),
            hours(),
        )
    )


def originals_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise audience overlap (Jaccard) of originals, to plan deduplicated reach."""
    programs_df = get_program_days(
        read_table(spark, data_dir, "original_programs")
    ).select(TITLE)
    viewing_df = on_demand(read_table(spark, data_dir, "viewing_records"))
    audiences_df = join_dimension(
        viewing_df, programs_df.distinct(), [TITLE], "left_semi"
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return count_shared_members(audiences_df, ACCOUNT, TITLE).select(
        F.col("item_a").alias("program_a"),
        F.col("item_b").alias("program_b"),
        F.col("size_a").alias("accounts_a"),
        F.col("size_b").alias("accounts_b"),
        F.col("shared").alias("shared_accounts"),
        (F.col("shared") / union_size).alias("overlap"),
    )


def franchise_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles into connected components by shared franchise tags, so totals are not split.

    Each family is named after its first title in sort order. An untagged title is its own family.
    """
    title_tags_df = materialize(
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .filter(F.col(TITLE) != "")
        .groupBy(TITLE, F.nullif(F.lower("franchise"), F.lit("")).alias("tag"))
        .agg(record_count())
    )
    titles_df = title_tags_df.groupBy(TITLE).agg(
        F.min("tag").alias("node"), *sums("record_count")
    )

    # Each title connects its tags, so components can be computed on the much smaller tag graph.
    roots_df = connected_components(
        join_dimension(title_tags_df, titles_df, [TITLE]), "tag", "node"
    )
    root_tag = F.coalesce("root", "node")
    family_key = F.coalesce(
        F.concat(F.lit("tag:"), root_tag), F.concat(F.lit("title:"), TITLE)
    )
    members_df = materialize(
        join_dimension(titles_df, roots_df, ["node"], "left").select(
            TITLE, "record_count", family_key.alias("family_key")
        )
    )
    families_df = members_df.groupBy("family_key").agg(
        F.min(TITLE).alias("family"),
        F.count("*").alias("family_titles"),
        F.sum("record_count").alias("family_records"),
    )
    return join_dimension(members_df, families_df, ["family_key"]).drop(
        "family_key", "record_count"
    )
