"""Diagnostic reports on how the labelling rules classify the data, for rule maintainers."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions import labels
from viewtally.functions.dates import date_filter, get_business_date, sunday_week
from viewtally.functions.measures import ad_minutes, ad_units, hours, record_count, sums
from viewtally.functions.numbers import ratio_or_null
from viewtally.functions.text import first_entry, title_case, trim_white_space
from viewtally.operators import lookups
from viewtally.operators.dominant import label_totals, rank_labels
from viewtally.operators.joins import prefilter_by_keys
from viewtally.operators.viewing import on_demand
from viewtally.schemas import ACCOUNT, DAY, TITLE, WITH_ADS
from viewtally.sources import materialize, read_table


def device_class_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewing by raw device name and device class, to find names that default to TV."""
    return (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .groupBy("device_name", "devices")
        .agg(record_count(), F.count_distinct(ACCOUNT).alias("account_count"), hours())
    )


def genre_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewing by the pair of reporting genres parsed from the raw genre strings."""
    # Raw genre strings repeat heavily, so pre-aggregate to parse once per group, not per record.
    raw_genres_df = (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .groupBy("display_primary_genre", "display_secondary_genre", TITLE)
        .agg(record_count(), *sums(WITH_ADS))
    )
    return raw_genres_df.groupBy(
        title_case("display_primary_genre").alias("display_primary_genres"),
        trim_white_space(first_entry("display_secondary_genre")).alias("primary_genre"),
    ).agg(*sums("record_count"), F.count_distinct(TITLE).alias("title_count"), hours())


def secondary_genre_by_title(
    spark: SparkSession, data_dir: str, *, run_at: datetime | None = None
) -> DataFrame:
    """Split each title's viewing into sports, kids, wrestling, recent originals and others."""
    return title_genres(
        read_table(spark, data_dir, "viewing_records"),
        read_table(spark, data_dir, "original_programs"),
        run_at,
    )


def title_genres(
    viewing_df: DataFrame,
    original_programs_df: DataFrame,
    run_at: datetime | None = None,
) -> DataFrame:
    """Aggregate viewing by title and secondary genre as of ``run_at``, which defaults to now."""
    labelled_df = lookups.attach_secondary_genre(
        on_demand(viewing_df), original_programs_df, get_business_date(run_at)
    )
    return labelled_df.groupBy(TITLE, "secondary_genre").agg(record_count(), hours())


def content_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify stored facts with the current rules and aggregate by stored and new label."""
    facts_df = read_table(spark, data_dir, "fact_history")
    content_type = labels.content_type(
        F.col("franchise"), F.col("display_primary_genres"), F.col("secondary_genre")
    )
    stored_label = F.col("content_types").alias("stored_label")
    grouped = facts_df.groupBy(stored_label, content_type.alias("content_type"))
    mix_df = materialize(grouped.agg(record_count(), hours()))
    total_hours = mix_df.select(F.sum("hours")).scalar()
    return mix_df.withColumn("hours_share", ratio_or_null("hours", total_hours))


def sports_news_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the viewing that would change content type if sports and news counted as TV genres."""
    input_cols = (
        F.col("franchise"),
        F.col("display_primary_genres"),
        F.col("secondary_genre"),
    )
    new_label = labels.content_type(*input_cols, tv_genres=("tv", "sports", "news"))
    return (
        read_table(spark, data_dir, "fact_history")
        .filter(F.col("secondary_genre").isin("Sports", "Kids"))
        .filter(new_label != labels.content_type(*input_cols))
        .groupBy(TITLE, new_label.alias("new_label"))
        .agg(record_count(), hours(), ad_minutes())
    )


def ad_length_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad length's share of ads watched, by year and week."""
    weekly_units = F.sum("ad_units").over(Window.partitionBy("view_year", "week"))
    return (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .groupBy(
            F.year(DAY).alias("view_year"),
            sunday_week(DAY).alias("week"),
            labels.ad_length(F.col("promo_length")).alias("silver_ad_duration"),
        )
        .agg(record_count(), ad_units())
        .withColumn("unit_share", ratio_or_null("ad_units", weekly_units))
    )


def title_label_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each title's content types by hours watched, to assess label noise."""
    return rank_labels(label_totals(read_table(spark, data_dir, "fact_history")))


def originals_label_drift(
    spark: SparkSession, data_dir: str, *, rebuild_day: date | None = None
) -> DataFrame:
    """Count the records per title that keep, lose or gain the recent-original label in a rebuild.

    "Recent" is relative to the run date, so a rebuild can label a record differently from the daily
    run on the day after viewing. Sports, kids and wrestling never get the label and are excluded.
    """
    rebuild_day = rebuild_day or get_business_date()
    programs_df = lookups.get_program_days(
        read_table(spark, data_dir, "original_programs")
    )
    rebuild_flags_df = programs_df.groupBy(TITLE).agg(
        (
            F.count_if(
                date_filter("base_date", lookups.get_recent_date_range(rebuild_day))
            )
            > 0
        ).alias("rebuilt")
    )
    day_offset = F.explode(F.lit(list(range(lookups.RECENT_DAYS)))).alias("days_later")
    daily_flags_df = (
        programs_df.select(TITLE, "base_date", day_offset)
        .select(
            TITLE,
            F.date_add("base_date", "days_later").alias(DAY),
            F.lit(True).alias("hit"),
        )
        .distinct()
    )

    viewing_df = on_demand(read_table(spark, data_dir, "viewing_records"))
    is_eligible = labels.genre_theme(F.col("display_secondary_genre")).isNull()
    is_recent_in_daily_run = F.col("hit").isNotNull()
    is_recent_in_rebuild = F.col("rebuilt")
    outcomes = {
        "kept_rows": is_recent_in_daily_run & is_recent_in_rebuild,
        "lost_rows": is_recent_in_daily_run & ~is_recent_in_rebuild,
        "gained_rows": ~is_recent_in_daily_run & is_recent_in_rebuild,
    }
    return (
        prefilter_by_keys(viewing_df, programs_df, [TITLE])
        .groupBy(TITLE, DAY)
        .agg(F.count_if(is_eligible).alias("record_count"))
        .join(daily_flags_df, [TITLE, DAY], "left")
        .join(rebuild_flags_df, TITLE)
        .groupBy(TITLE)
        .agg(
            *sums("record_count"),
            *[
                F.sum(F.when(condition, F.col("record_count")).otherwise(0)).alias(name)
                for name, condition in outcomes.items()
            ],
        )
        .filter(F.greatest(*outcomes) > 0)
    )
