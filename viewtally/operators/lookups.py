"""The two manually maintained title lookups: slot durations and original programs.

Titles are matched in lowercase without trimming, and null titles never match.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.dates import DateRange, date_filter
from viewtally.functions.labels import corrected_duration, secondary_genre
from viewtally.functions.rules import DEFAULT_RULES, Rules
from viewtally.operators.joins import join_dimension
from viewtally.schemas import TITLE

# Lookback window: an original is recent if reported within this many days before the run day.
RECENT_DAYS = 5


def normalize_duration_lookup(title_durations: DataFrame) -> DataFrame:
    """Drop null titles and lowercase the rest. Duplicates are preserved."""
    non_null = title_durations.filter(F.col(TITLE).isNotNull())
    return non_null.select(F.lower(TITLE).alias(TITLE), "set_duration")


def correct_durations(
    title_durations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Correct known data entry errors in each row of the duration lookup."""
    corrected = corrected_duration(F.col("set_duration"), rules.duration_corrections)
    return title_durations.withColumn("set_duration", corrected)


def get_unambiguous_durations(
    title_durations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return titles with one distinct corrected duration, with that value as ``known_duration``."""
    unambiguous = _get_duration_bounds(title_durations, rules).filter(
        F.col("shortest") == F.col("longest")
    )
    return unambiguous.select(TITLE, F.col("shortest").alias("known_duration"))


def conflicting_durations(
    title_durations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return titles whose corrected durations conflict, with the ``shortest`` and ``longest``."""
    return _get_duration_bounds(title_durations, rules).filter(
        F.col("shortest") < F.col("longest")
    )


def attach_durations(viewing: DataFrame, title_durations: DataFrame) -> DataFrame:
    """Left join ``set_duration`` by title. Records fan out if a title has multiple lookup rows."""
    return join_dimension(
        viewing, normalize_duration_lookup(title_durations), [TITLE], "left"
    )


def get_program_days(original_programs: DataFrame) -> DataFrame:
    """Return the lowercase titles and report dates of original programs, excluding null titles."""
    non_null = original_programs.filter(F.col("program").isNotNull())
    return non_null.select(F.lower("program").alias(TITLE), "base_date")


def get_recent_date_range(run_day: date) -> DateRange:
    """Return the lookback window for recent originals as of ``run_day``."""
    return DateRange.before(run_day, RECENT_DAYS)


def attach_secondary_genre(
    viewing: DataFrame, original_programs: DataFrame, run_day: date
) -> DataFrame:
    """Add ``secondary_genre`` as of ``run_day``, regardless of the viewing date."""
    recent_originals = (
        get_program_days(original_programs)
        .filter(date_filter("base_date", get_recent_date_range(run_day)))
        .select(TITLE, F.lit(True).alias("_is_recent"))
        .distinct()
    )
    label = secondary_genre(F.col("display_secondary_genre"), F.col("_is_recent"))
    flagged = join_dimension(viewing, recent_originals, [TITLE], "left")
    return flagged.withColumn("secondary_genre", label).drop("_is_recent")


def _get_duration_bounds(title_durations: DataFrame, rules: Rules) -> DataFrame:
    return (
        normalize_duration_lookup(correct_durations(title_durations, rules))
        .groupBy(TITLE)
        .agg(
            F.min("set_duration").alias("shortest"),
            F.max("set_duration").alias("longest"),
        )
    )
