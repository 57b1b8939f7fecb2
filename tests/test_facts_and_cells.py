"""Test one day of viewing from records to facts to dashboard cells against hand-computed values."""

import re
from datetime import date

import pytest

from tests.building import (
    AUGUST_1,
    fact,
    create_input_df,
    make_title_lookup_row,
    make_original_production,
    make_record,
    make_snapshot,
    write_tables,
)
from tests.comparing import assert_same_rows, get_physical_plan
from viewtally.functions.dates import DateRange
from viewtally.operators.cells import MEASURES, HoursBasis, build_daily_cells
from viewtally.operators.dominant import build_title_cells
from viewtally.operators.facts import FactInputs, build_facts, union_with_history
from viewtally.plans.builds import legacy_ad_rate_table
from viewtally.schemas import SchemaError

RUN_DAY = date(2023, 8, 2)

RECORD_COLUMNS = (
    """account device_name display_primary_genre display_secondary_genre franchise
    title ad_viewed promo_length with_ads no_ads""".split()
)
RECORDS = [
    ("u1", "Ios Mobile", "tv", "Sports; News", None, "Show A", 3, 11, 3700, 3600),
    ("u1", "Www", "movies", " Kids &Family", None, "Film B", 2, 20, 7300, 7200),
    ("u2", "Stick", "tv", "Drama", None, "Orig C", None, None, None, 1800),
    ("u2", "Stick", "sports", "Premier & League", None, "Match D", 0, 40, 600, 600),
    ("u3", "Www", "tv", "News", None, "Show E", 1, 65, 60, 60),
    (None, "Www", "tv", "News", None, "Show E", 1, 65, 60, 60),
    ("u1", "ios mobile", "movies", "", "WWE", "Slam F", 1, 95.5, 100, 10),
    ("u4", None, None, None, None, None, 1, 80, 60, 60),
]


@pytest.fixture(scope="module")
def day_dir(tmp_path_factory) -> str:
    records = [make_record(**dict(zip(RECORD_COLUMNS, row))) for row in RECORDS]
    return write_tables(
        tmp_path_factory.mktemp("day"),
        viewing_records=[
            *records,
            make_record(account="u1", consumption_type_detail="live"),
        ],
        account_days=[
            make_snapshot("u1"),
            make_snapshot("u1"),
            make_snapshot("u2"),
            make_snapshot("u3", tier="Free"),
        ],
        original_programs=[
            make_original_production("ORIG c", AUGUST_1),
            make_original_production("Show E", date(2023, 7, 27)),
        ],
        title_durations=[
            make_title_lookup_row("SHOW A", 20),
            make_title_lookup_row(None, 60),
        ],
    )


@pytest.fixture
def inputs(spark, day_dir) -> FactInputs:
    return FactInputs.read(spark, day_dir)


def test_builds_premium_facts(inputs):
    derived_columns = (
        """devices primary_genre secondary_genre set_duration silver_ad_duration
        content_types ad_time_watched week""".split()
    )
    assert_same_rows(
        build_facts(inputs, RUN_DAY).select(*derived_columns),
        [
            ("Mobile", "sports", "Sports", 20, "<12S", "TV-Sports", 100.0, 31),
            ("Web", " kids ", "Kids", None, "15S", "Movies-Kids", 100.0, 31),
            ("TV", "drama", "Tv-original", None, "", "TV-Originals", None, 31),
            ("TV", "premier ", "Sports", None, "30S", "TV-Others", 0.0, 31),
            ("TV", None, "Others", None, ">95", "TV-Wwe", 90.0, 31),
        ],
    )


def test_all_tier_facts_include_accounts_without_a_snapshot(inputs):
    facts = build_facts(inputs, RUN_DAY, tier=None)
    counts = facts.groupBy("account_entitlement").count()
    assert_same_rows(counts, [("Premium", 5), ("Free", 1), (None, 1)])
    free_facts = facts.filter("account_entitlement = 'Free'")
    assert_same_rows(free_facts, build_facts(inputs, RUN_DAY, "Free"))


def test_builds_facts_from_catalog_tables_with_default_run_day(spark, inputs):
    for name, table in vars(inputs).items():
        table.createOrReplaceTempView(name)
    facts = build_facts(FactInputs(*map(spark.table, vars(inputs))), tier="Free")
    cells = build_daily_cells(facts).select("account_entitlement", "content_types")
    assert_same_rows(cells, [("Free", "TV-Others")])


def test_run_day_determines_recent_originals(inputs):
    def get_recent_originals(run_day: date):
        facts = build_facts(inputs, run_day, tier=None)
        return facts.filter("content_types = 'TV-Originals'").select("display_name")

    assert_same_rows(get_recent_originals(AUGUST_1), [("show e",)])
    assert_same_rows(get_recent_originals(date(2023, 8, 6)), [("orig c",)])
    assert_same_rows(get_recent_originals(date(2023, 8, 7)), [])


def test_builds_daily_cells_for_each_hours_basis(inputs):
    facts = build_facts(inputs, RUN_DAY)
    assert_same_rows(
        build_daily_cells(facts).select("primary_genre", *MEASURES),
        [
            ("sports", 1, 3.0, 2.0, 1.03),
            ("kids", 1, 2.0, 2.0, 2.03),
            ("drama", 1, None, None, None),
            ("premier", 1, 0.0, 0.0, 0.17),
            (None, 1, 1.0, 2.0, 0.03),
        ],
    )
    assert_same_rows(
        build_daily_cells(facts, HoursBasis.NO_ADS).select(
            "primary_genre", "hours_watched"
        ),
        [
            ("sports", 1.0),
            ("kids", 2.0),
            ("drama", 0.5),
            ("premier", 0.17),
            (None, 0.0),
        ],
    )


def test_legacy_report_counts_duplicate_snapshots(spark, day_dir):
    days = DateRange(AUGUST_1, AUGUST_1)
    report = legacy_ad_rate_table(spark, day_dir, days=days, run_day=RUN_DAY)
    assert_same_rows(
        report.select("content_types", *report.columns[-5:]),
        [
            ("Tv-Sports", 6.0, 3.0, 2.0, 3.0, 1.5),
            ("Movies-kids", 4.0, 3.0, 4.0, 1.0, 0.75),
            ("Tv-originals", None, None, 0.5, 0.0, 0.0),
            ("Tv-Others", 0.0, 0.0, 0.17, 0.0, 0.0),
            ("Tv-WWE", 2.0, 3.0, 0.01, 200.0, 300.0),
        ],
    )


def test_title_cells_keep_top_labels_including_ties(spark):
    rows = [
        ("two spellings", "TV-Kids", 3600),
        ("two spellings", "Tv-Kids", 3600),
        ("two spellings", "Movies", 7200),
        ("tie once displayed", "TV-Sports", 100),
        ("tie once displayed", "TV-Others", 95),
        ("clear winner", "Odd Label", 7200),
        ("clear winner", "TV-Others", 3600),
        ("no hours", "Movies", None),
        ("null label wins", None, 7200),
        ("null label wins", "Movies", 3600),
        (None, "Movies", 9999),
    ]
    facts = [
        fact(title=title, content_types=label, with_ads=n) for title, label, n in rows
    ]
    title_cells = build_title_cells(create_input_df(spark, "fact_history", facts))
    assert_same_rows(
        title_cells.select("display_name", "content_type", "hours_watched"),
        [
            ("two spellings", "TV-Kids", 2.0),
            ("two spellings", "Movies", 2.0),
            ("tie once displayed", "TV-Sports", 0.03),
            ("tie once displayed", "TV-Others", 0.03),
            ("clear winner", "odd label", 2.0),
            ("no hours", "Movies", None),
        ],
    )


def test_union_with_history_requires_all_fact_columns(inputs):
    facts = build_facts(inputs, RUN_DAY)
    assert (
        union_with_history(facts, facts.select(*facts.columns[::-1])).distinct().count()
        == 5
    )
    with pytest.raises(SchemaError, match="week is missing"):
        union_with_history(facts, facts.drop("week"))


def test_scans_use_predicate_pushdown_and_column_pruning(inputs):
    plan = get_physical_plan(
        build_daily_cells(build_facts(inputs.on(DateRange(AUGUST_1, RUN_DAY)), RUN_DAY))
    )
    assert "GreaterThanOrEqual(adobe_date,2023-08-01)" in plan
    assert "LessThanOrEqual(report_date,2023-08-02)" in plan
    assert "EqualTo(entitlement,Premium)" in plan
    assert not re.search("ReadSchema: .*(ad_served|loaded_at|promo_length)", plan)
