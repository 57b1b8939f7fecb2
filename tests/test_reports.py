"""Test reports on small datasets against manually calculated results."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import (
    AUGUST_1,
    fact,
    make_title_lookup_row,
    make_original_production,
    make_record,
    make_snapshot,
    write_tables,
)
from tests.comparing import assert_same_rows, get_physical_plan, to_sorted_rows, run_sql
from viewtally.functions.dates import DateRange
from viewtally.plans import backfills
from viewtally.reports import (
    ad_rates,
    completeness,
    exposure,
    labelling,
    membership,
    planning,
)


def july(day: int) -> date:
    return date(2023, 7, day)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes the given input rows and runs a report on them."""
    return lambda job, options=None, **tables: job(
        spark, write_tables(tmp_path, **tables), **(options or {})
    )


def test_snapshot_gap_days_reports_every_day_of_outage(report):
    gaps_df = report(
        completeness.snapshot_gap_days,
        account_days=[make_snapshot(day=july(n)) for n in (1, 12, 14)]
        + [make_snapshot("b", july(13))],
        viewing_records=[make_record(day=july(n)) for n in (1, 5, 5, 13, 20)],
    )
    outage_rows = [
        (july(n), 0, 0, None, 0, 1, 2 if n == 5 else 0) for n in range(2, 12)
    ]
    complete_rows = [(july(n), 1, 0, 0.0, 0, 0, 0) for n in (1, 12, 14)]
    assert_same_rows(
        gaps_df, [*outage_rows, *complete_rows, (july(13), 1, 1, 0.5, 1, 0, 0)]
    )


def test_abandonment_excludes_midnight_rollover_and_watched_preroll(report):
    def make_midroll(account: str, offset_minutes: int) -> dict:
        event_time = datetime(2023, 8, 1, 23, 50) + timedelta(minutes=offset_minutes)
        return make_record(
            account=account,
            day=event_time.date(),
            event_time=event_time,
            promo_video_position="Mid",
        )

    records = [
        make_record(account="watches"),
        make_record(account="leaves", with_ads=60, no_ads=0),
    ]
    records += [
        make_midroll("goes on", 0),
        make_midroll("goes on", 0),
        make_midroll("goes on", 41),
    ]
    records += [make_midroll("pauses", 0), make_midroll("pauses", 42)]
    abandonment_df = report(exposure.ad_break_abandonment, viewing_records=records)
    assert_same_rows(
        abandonment_df, [("Preroll", 60, 2, 1, 0.5), ("Mid", 60, 4, 3, 0.75)]
    )


def test_reconciliation_distinguishes_relabelling_and_backfills_from_data_loss(
    spark, tmp_path
):
    days = [july(n) for n in (1, 2, 3, 4)]
    data_dir = write_tables(
        tmp_path,
        viewing_records=[
            make_record(day=day, title=title)
            for day in days
            for title in ("new", "old")
        ],
        account_days=[make_snapshot(day=day) for day in days],
        original_programs=[make_original_production("new", july(1))],
    )
    for day, run_day in zip(days, (july(2), july(20), None, july(5))):
        if run_day:
            options = {"days": DateRange(day, day), "run_day": run_day}
            backfills.dash_replace_days(spark, data_dir, data_dir, **options)
    backfills.dash_backfill_day(
        spark, data_dir, data_dir, day=july(3), run_day=july(20)
    )
    write_tables(tmp_path, viewing_records=[make_record(day=july(4))])

    counts = (
        completeness.dash_reconciliation(spark, data_dir)
        .orderBy("adobe_date")
        .collect()
    )
    outcomes = [
        {k: n for k, n in row.asDict().items() if "_cells" in k and n} for row in counts
    ]
    assert outcomes == [
        {"relabelled_cells": 2},
        {"equal_cells": 1},
        {"backfilled_cells": 1},
        {"surplus_cells": 1, "differing_cells": 1},
    ]


def test_late_arrival_profile_reports_delays(report):
    records = [
        make_record(loaded_at=datetime(2023, 8, day, 23)) for day in (1, 1, 2, 6)
    ]
    options = {"complete_percent": 75}
    profile_df = report(
        completeness.late_arrival_profile, options, viewing_records=records
    )
    assert_same_rows(profile_df, [(AUGUST_1, 4, 0.25, 1, 5)])


def test_near_misses_differ_only_in_whitespace(report):
    near_misses_df = report(
        completeness.title_list_near_misses,
        viewing_records=[
            make_record(title="Show"),
            make_record(title="SHOW"),
            make_record(title="Other"),
        ],
        title_durations=[
            make_title_lookup_row("Show ", 40),
            make_title_lookup_row("other", 20),
            make_title_lookup_row("other ", 20),
        ],
        original_programs=[make_original_production("Shows", AUGUST_1)],
    )
    assert_same_rows(near_misses_df, [("title_durations", "show", "show ", 2)])


def test_tier_transitions_between_months(report):
    july_snapshots = [make_snapshot(account, july(31)) for account in "abc"]
    august_snapshots = [make_snapshot("a"), make_snapshot("b", tier="Free")]
    transitions_df = report(
        membership.tier_transitions, account_days=july_snapshots + august_snapshots
    )
    assert [row[1:4] for row in to_sorted_rows(transitions_df)] == [
        ("Premium", "Free", 1),
        ("Premium", "Premium", 1),
        ("Premium", None, 1),
    ]


def test_daily_ad_cap_impact_reports_lost_minutes(report):
    records = [make_record(account="light")] + [make_record(account="heavy")] * 7
    impact_df = report(
        exposure.daily_ad_cap_impact, {"cap_minutes": (5, 7)}, viewing_records=records
    )
    expected = [(july(30), 5, 2, 1, 8.0, 2.0, 0.25), (july(30), 7, 2, 0, 8.0, 0.0, 0.0)]
    assert_same_rows(impact_df, expected)


def test_rolling_reach_counts_distinct_accounts_per_window(report):
    records = [
        make_record(account=account, day=july(n))
        for account, n in zip("abac", (1, 1, 7, 8))
    ]
    reach_df = report(exposure.rolling_ad_reach, viewing_records=records)
    assert_same_rows(
        reach_df, [(july(1), 2, 2, 2), (july(7), 1, 2, 2), (july(8), 1, 2, 3)]
    )


def test_weekly_frequency_bands(report):
    ads_by_account = {"a": None, "b": 9.75, "c": 10, "d": 29}
    records = [
        make_record(account=account, ad_viewed=ad_count)
        for account, ad_count in ads_by_account.items()
    ]
    bands_df = report(exposure.weekly_ad_frequency, viewing_records=records)
    expected = [
        ("none", 1, 0.0, 0.25),
        ("under 10", 1, 9.75, 0.25),
        ("under 30", 2, 39.0, 0.5),
    ]
    assert_same_rows(bands_df.drop("week_start"), expected)


def test_content_type_mix_compares_stored_labels_with_current_rules(report):
    facts = [
        fact(with_ads=3600, franchise="WWE"),
        fact(with_ads=10_800, content_types=None),
    ]
    mix_df = report(labelling.content_type_mix, fact_history=facts)
    expected = [
        ("TV-Others", "TV-Wwe", 1, 1.0, 0.25),
        (None, "TV-Others", 1, 3.0, 0.75),
    ]
    assert_same_rows(mix_df, expected)


def test_breakdown_effects_sum_to_ad_rate_change(report):
    def make_fact_with_ad_rate(
        day: date, devices: str, hours: int, ad_rate: int
    ) -> dict:
        seconds = {"with_ads": 3600 * hours, "ad_time_watched": 60 * ad_rate * hours}
        return fact(day=day, devices=devices, **seconds)

    facts = [
        make_fact_with_ad_rate(date(2023, 5, 1), "TV", 9, 9),
        make_fact_with_ad_rate(july(1), "TV", 1, 4),
    ]
    facts += [
        make_fact_with_ad_rate(AUGUST_1, "TV", 1, 6),
        make_fact_with_ad_rate(AUGUST_1, "Web", 3, 2),
    ]
    effects_df = report(planning.ad_rate_change_breakdown, fact_history=facts)
    assert_same_rows(
        effects_df.drop("account_entitlement", "content_types"),
        [
            (AUGUST_1, "TV", 1.0, 0.25, 4.0, 6.0, 1.25, -3.75),
            (AUGUST_1, "Web", 0.0, 0.75, 2.0, 2.0, 0.0, 1.5),
        ],
    )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_reach_plan_matches_greedy_maximum_coverage(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    audiences = defaultdict(set)
    ad_views_sql = (
        "SELECT display_name, adobe_tracking_id FROM ${on_demand} WHERE ad_viewed > 0"
    )
    for title, account in to_sorted_rows(
        run_sql(f"{ad_views_sql} AND display_name <> '' GROUP BY ALL", data_dir)
    ):
        audiences[title].add(account)
    all_accounts, reached, expected = set().union(*audiences.values()), set(), []
    while reached != all_accounts and len(expected) < 6:
        title = min(
            audiences, key=lambda title: (-len(audiences[title] - reached), title)
        )
        incremental_reach = len(audiences[title] - reached)
        reached |= audiences[title]
        share = len(reached) / len(all_accounts)
        expected.append(
            (
                len(expected) + 1,
                title,
                len(audiences[title]),
                incremental_reach,
                len(reached),
                share,
            )
        )
    assert_same_rows(planning.title_reach_plan(spark, data_dir, picks=6), expected)


@pytest.mark.parametrize("accounts", [50, 150])
def test_subtotal_partition_count_scales_with_accounts(report, configure, accounts):
    configure("spark.viewtally.rowsPerTask", 20)
    facts = [
        fact(account=str(n), devices=device)
        for n in range(accounts)
        for device in ("TV", "Web")
    ]
    subtotals_df = report(ad_rates.ad_rate_subtotals, fact_history=facts)
    assert f", {accounts // 10}), REPARTITION_BY_NUM" in get_physical_plan(subtotals_df)
    grand_total_df = subtotals_df.filter(F.col("total_level") == 15).select(
        "account_count", "ad_minutes"
    )
    assert_same_rows(grand_total_df, [(accounts, 2.0 * accounts)])
