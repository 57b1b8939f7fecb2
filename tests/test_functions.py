"""Edge case tests for column functions. The malformed text is synthetic test data."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from viewtally.functions import dates, labels, numbers, text
from viewtally.functions.dates import DateRange

NBSP = "\N{NO-BREAK SPACE}"


@pytest.fixture
def assert_maps(spark):
    """Check a Column function against a mapping from arguments to expected results."""

    def check(function, types: str, cases: dict) -> None:
        schema = ", ".join(f"arg{n} {dtype}" for n, dtype in enumerate(types.split()))
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        input_df = spark.createDataFrame(rows, schema)
        results = input_df.select(function(*map(F.col, input_df.columns))).collect()
        assert dict(zip(cases, [row[0] for row in results])) == cases

    return check


def test_trim_removes_unicode_whitespace(assert_maps):
    cases = {
        f"\ta b{NBSP}": "a b",
        "\N{EM SPACE}\n": "",
        "a\n": "a",
        "": "",
        None: None,
    }
    assert_maps(text.trim_white_space, "string", cases)


def test_title_case_capitalizes_after_punctuation(assert_maps):
    cases = {
        "TV": "Tv",
        "late  night": "Late  Night",
        "sci-fi & KIDS/family": "Sci-Fi & Kids/Family",
        "tv_movie (hd)": "Tv_Movie (Hd)",
        "a- b--c-": "A- B--C-",
        "kid's 4k": "Kid's 4k",
        f"émission{NBSP}spéciale\tx": f"Émission{NBSP}Spéciale\tX",
        "": "",
        None: None,
        **{f"a{delimiter}b": f"A{delimiter}B" for delimiter in text.WORD_DELIMITERS},
    }
    assert_maps(text.title_case, "string", cases)


def test_first_entry_skips_empty_entries_and_does_not_trim(assert_maps):
    cases = {
        ";Drama ; x": "drama ",
        "A&B,C": "a",
        " ,B": " ",
        ";,&": None,
        "": None,
        None: None,
    }
    assert_maps(text.first_entry, "string", cases)


def test_weeks_start_on_sunday_across_years(assert_maps):
    days = list(DateRange(date(1999, 12, 20), date(2028, 1, 10)))
    assert_maps(
        dates.sunday_week, "date", {day: int(day.strftime("%U")) for day in days}
    )
    sundays = {
        day: date.fromordinal(day.toordinal() - day.isoweekday() % 7) for day in days
    }
    assert_maps(dates.week_start, "date", sundays)


def test_day_bitmask_round_trips(spark):
    january = {n: date(2023, 1, n) for n in range(1, 32)}
    input_days = [january[n] for n in (1, 2, 2, 15, 29, 30, 31)]
    days = spark.createDataFrame([(day,) for day in input_days], "day date")
    mask = days.select(dates.day_bitmask("day").alias("mask"))
    date_ranges = mask.select(
        F.inline(dates.bitmask_to_date_ranges(F.lit(january[1]), F.col("mask")))
    ).collect()
    assert [(first.day, last.day) for first, last in date_ranges] == [
        (1, 2),
        (15, 15),
        (29, 31),
    ]
    day_flags = mask.select(
        *[dates.is_day_in_bitmask(F.lit(day), "mask") for day in january.values()]
    ).first()
    assert list(day_flags) == [day in input_days for day in january.values()]


def test_business_date_uses_business_time_zone():
    assert dates.get_business_date(datetime(2023, 8, 2, 2, tzinfo=UTC)) == date(
        2023, 8, 1
    )
    assert dates.get_business_date(datetime(2023, 8, 2, 4, tzinfo=UTC)) == date(
        2023, 8, 2
    )
    assert dates.get_business_date(datetime(2023, 1, 2, 4, tzinfo=UTC)) == date(
        2023, 1, 1
    )
    assert 0 <= (datetime.now(UTC).date() - dates.get_business_date()).days <= 1
    with pytest.raises(ValueError, match="time zone"):
        dates.get_business_date(datetime(2023, 8, 2))


def test_date_range_splits_without_gaps_or_overlap():
    days = DateRange(date(2023, 2, 25), date(2023, 3, 3))
    for num_parts in (1, 2, 3, 7, 50):
        subranges = days.split(num_parts)
        assert len(subranges) == min(num_parts, 7)
        assert [day for subrange in subranges for day in subrange] == list(days)
    with pytest.raises(ValueError, match="before its start"):
        DateRange(days.last, days.first)


def test_halves_are_rounded_away_from_zero(assert_maps):
    cases = {18.0: 0.01, -18.0: -0.01, 17.9: 0.0, 90.0: 0.03, 3618.0: 1.01, None: None}
    assert_maps(
        lambda total: numbers.round_half_up(total, per=3600, decimals=2),
        "double",
        cases,
    )


def test_rounding_and_comparison_tolerate_floating_point_error(assert_maps):
    below = math.nextafter(30, 0)
    above = math.nextafter(30, 60)
    assert_maps(
        lambda total: numbers.round_half_up(total, per=60),
        "double",
        {below: 1, 29.999: 0},
    )
    assert_maps(
        lambda total: numbers.exceeds(total, 30), "double", {above: False, 30.001: True}
    )


def test_ratio_is_null_for_near_zero_denominator(assert_maps):
    cases = {
        (1.0, 0.1 + 0.2 - 0.3): None,
        (1.0, 0.0): None,
        (1.0, None): None,
        (1.0, -0.5): -2.0,
    }
    assert_maps(numbers.ratio_or_null, "double double", cases)


def test_decimal_ratio_is_rounded_once(assert_maps):
    cases = {
        (49996.0, 10_000_000.0): 0.0,
        (1.0, 1.6): 0.63,
        (-1.0, 1.6): -0.63,
        (2.0, 0.01): 200.0,
        (1.0, 0.0): 0.0,
        (None, 1.0): 0.0,
        (1.0, None): 0.0,
    }
    assert_maps(numbers.decimal_ratio, "double double", cases)


def test_device_names_must_match_exactly(assert_maps):
    cases = {
        "Android Mobile": "Mobile",
        "android mobile": "TV",
        "Www": "Web",
        "Www ": "TV",
    }
    assert_maps(labels.device_class, "string", {**cases, None: "TV"})


def test_ad_length_buckets_include_upper_bound(assert_maps):
    cases = {
        11.9: "<12S",
        12.0: "15S",
        20.0: "15S",
        20.5: "30S",
        40.0: "30S",
        65.0: "60S",
    }
    cases |= {80.0: "75S", 95.0: "90S", 95.1: ">95", math.nan: "", None: ""}
    assert_maps(labels.ad_length, "double", cases)


def test_genre_keywords_take_precedence_over_recent_originals(assert_maps):
    cases = {
        ("Kids;Transport", True): "Sports",
        ("Premier\n& League", False): "Sports",
        ("League;Premier", False): "Others",
        ("WWE;kids", True): "Kids",
        ("wwe", True): "WWE",
        (None, True): "Tv-original",
        (None, None): "Others",
    }
    assert_maps(labels.secondary_genre, "string boolean", cases)


def test_content_type_uses_first_matching_rule(assert_maps):
    cases = {
        ("WWE", "Movies", "Kids"): "TV-Wwe",
        ("wwe ", "TV", "Sports"): "TV-Sports",
        (None, "Sports", "Sports"): "TV-Others",
        (None, "tv", "Kids"): "TV-Kids",
        (None, "Movies", "Kids"): "Movies-Kids",
        (None, "Movies", "Tv-original"): "TV-Originals",
        (None, "Movies", "Sports"): "Movies",
        (None, "Movies", None): "TV-Others",
        (None, None, None): "TV-Others",
    }
    assert_maps(labels.content_type, "string string string", cases)


def test_normalizes_label_spellings(assert_maps):
    exact = {
        "Tv-WWE": "TV-Wwe",
        "tv-wwe": "tv-wwe",
        "Tv-Kids ": "Tv-Kids ",
        "": "",
        None: None,
    }
    assert_maps(labels.current_spelling, "string", exact)
    case_insensitive = {
        "tv-WWE": "TV-Wwe",
        "MOVIES": "Movies",
        "Tv-Kids ": "tv-kids ",
        None: None,
    }
    assert_maps(labels.canonical_spelling, "string", case_insensitive)


def test_duration_ranges_and_corrections(assert_maps):
    assert_maps(
        labels.duration_range,
        "int",
        {20: "20-39", 150: "150", 240: "240-269", None: None},
    )
    assert_maps(
        labels.corrected_duration, "int", {50: 40, 40: 40, 150: 150, None: None}
    )


def test_trim_matches_unicode_whitespace_regex(spark):
    padded = [(f"{chr(n)}a{chr(n)}",) for n in range(0x3100)] + [
        ("",),
        (" ",),
        ("a ",),
        (None,),
    ]
    expected = F.regexp_replace("value", r"(?U)^\s+|\s+\z", "")
    df = spark.createDataFrame(padded, "value string")
    assert df.filter(~text.trim_white_space("value").eqNullSafe(expected)).isEmpty()


@pytest.mark.parametrize(("per", "decimals"), [(1, 0), (60, 0), (3600, 2)])
def test_rounding_matches_decimal_arithmetic(spark, per, decimals):
    n = F.col("id")
    totals = F.array(
        n / 4, n * 0.1, n / 7, n / 2 - 4e-7, n / 2 - 6e-7, n * 1e7 + 0.5, F.lit(None)
    )
    df = spark.range(-20_000, 20_000).select(F.explode(totals).alias("x"))
    total = F.col("x")
    expected = F.round(F.round(total, 6) * 10**decimals / per) / 10**decimals
    actual = numbers.round_half_up(total, per=per, decimals=decimals)
    assert df.filter(
        ~actual.cast("string").eqNullSafe(expected.cast("string"))
    ).isEmpty()
