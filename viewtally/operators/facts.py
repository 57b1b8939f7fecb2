"""Fact table construction: raw viewing records classified and enriched with tier and duration."""

from collections.abc import Collection
from dataclasses import dataclass, fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions import labels
from viewtally.functions.dates import (
    DateRange,
    date_filter,
    get_business_date,
    sunday_week,
)
from viewtally.functions.measures import ad_seconds
from viewtally.functions.rules import DEFAULT_RULES, Rules
from viewtally.functions.text import first_entry, title_case
from viewtally.operators.lookups import attach_durations, attach_secondary_genre
from viewtally.operators.tiers import attach_all_tiers, filter_by_tier
from viewtally.operators.viewing import on_demand
from viewtally.schemas import DAY, FACTS, require_columns
from viewtally.sources import read_table


@dataclass(frozen=True)
class FactInputs:
    """The four source tables that facts are built from."""

    viewing_records: DataFrame
    account_days: DataFrame
    title_durations: DataFrame
    original_programs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "FactInputs":
        """Read the four source tables from ``data_dir``."""
        return cls(*[read_table(spark, data_dir, field.name) for field in fields(cls)])

    def on(self, days: DateRange | Collection[date] | None) -> "FactInputs":
        """Filter the two large tables to ``days``, if given, to avoid full table scans."""
        if days is None:
            return self
        return replace(
            self,
            viewing_records=self.viewing_records.filter(date_filter(DAY, days)),
            account_days=self.account_days.filter(date_filter("report_date", days)),
        )


def build_facts(
    inputs: FactInputs,
    run_day: date | None = None,
    tier: str | None = labels.PREMIUM,
    rules: Rules = DEFAULT_RULES,
    *,
    store_members: bool = False,
) -> DataFrame:
    """Build on-demand viewing facts for one tier, or for all viewers if ``tier=None``.

    ``run_day`` (default: today) determines which originals are recent. The duration lookup is not
    corrected or deduplicated. Multi-batch jobs should set ``store_members``; see
    ``filter_by_tier``.
    """
    viewing = on_demand(inputs.viewing_records, rules)
    if tier is None:
        viewing = attach_all_tiers(viewing, inputs.account_days)
    else:
        viewing = filter_by_tier(
            viewing, inputs.account_days, tier, store_members=store_members
        )
    viewing = attach_durations(viewing, inputs.title_durations)
    return add_derived_columns(
        viewing, inputs.original_programs, run_day, rules
    ).select(*FACTS.names)


def add_derived_columns(
    viewing: DataFrame,
    original_programs: DataFrame,
    run_day: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add the week, genres, ad length, ad time and content type to ``on_demand`` records."""
    enriched = attach_secondary_genre(
        viewing, original_programs, run_day or get_business_date()
    )
    input_cols = map(F.col, ("franchise", "display_primary_genre", "secondary_genre"))
    content_type = labels.content_type(*input_cols, rules.tv_genres, rules.spellings)
    return enriched.withColumns(
        {
            "week": sunday_week(DAY),
            "display_primary_genres": title_case("display_primary_genre"),
            "primary_genre": first_entry("display_secondary_genre"),
            "silver_ad_duration": labels.ad_length(F.col("promo_length")),
            "ad_pod_name": F.col("promo_video_position"),
            "ad_time_watched": ad_seconds(),
            "content_types": content_type,
        }
    )


def union_with_history(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Union facts with unmodified history. Raise if its columns differ from the fact schema."""
    require_columns("fact history", history.schema, FACTS)
    return facts.unionByName(history)
