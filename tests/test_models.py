"""Test models against held-out data, known synthetic effects and mathematical invariants."""

import math
from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.building import (
    fact,
    make_title_lookup_row,
    make_record,
    make_snapshot,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql
from viewtally.functions.dates import DateRange
from viewtally.functions.labels import CONTENT_TYPES
from viewtally.models.durations import title_duration_model
from viewtally.models.factors import ad_rate_factors, fit_factors
from viewtally.models.regressions import ad_rate_effect_on_viewing
from viewtally.models.segments import viewer_segments
from viewtally.replays import ad_units_forecast, premium_exit_model

# These records must not cause any model to fail or materially affect its fit.
EDGE_CASE_RECORDS = [
    make_record(account=None, ad_viewed=1e6, day=date(2023, 7, 20)),
    make_record(consumption_type_detail="Live", ad_viewed=1e6, day=date(2023, 7, 20)),
    make_record(
        account="",
        title="",
        day=date(2000, 1, 1),
        ad_viewed=None,
        with_ads=-1,
        no_ads=0,
    ),
    make_record(
        title=None, day=date(2023, 6, 1), ad_viewed=None, ad_served=None, no_ads=None
    ),
]


def copy_tables_as_of(cutoff: date, data_dir: str, output_dir) -> str:
    """Copy the raw tables, excluding rows dated after the cutoff."""
    for name, column in {
        "viewing_records": "adobe_date",
        "account_days": "report_date",
    }.items():
        filtered = run_sql(f"FROM {name} WHERE {column} <= DATE '{cutoff}'", data_dir)
        pq.write_table(filtered, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_factors_match_marginal_totals_and_are_multiplicative(spark, request, folder):
    cells = (
        ad_rate_factors(spark, request.getfixturevalue(folder))
        .toPandas()
        .fillna("<null>")
    )
    one_hot = np.column_stack(
        [
            cells[name] == value
            for name in cells.columns[:4]
            for value in cells[name].unique()
        ]
    ).astype(float)
    np.testing.assert_allclose(
        cells.expected_minutes @ one_hot, cells.ad_minutes @ one_hot, 1e-7
    )
    log_rates = np.log(cells.expected_minutes / cells.hours)
    np.testing.assert_allclose(
        one_hot @ np.linalg.lstsq(one_hot, log_rates)[0], log_rates, atol=1e-7
    )


def test_factors_match_known_solution(spark):
    rows = [("a", None, 1.0, 10.0), ("a", "y", 1.0, 30.0)]
    rows += [("", None, 1.0, 40.0), ("", "y", 1.0, 20.0)]
    cells = spark.createDataFrame(
        rows, "first string, second string, hours double, minutes double"
    )
    fitted = fit_factors(cells, ["first", "second"], "hours", "minutes")
    assert_same_rows(fitted, [(*row, 20.0 if row[0] else 30.0) for row in rows])


@pytest.mark.parametrize("length", [12, 1200])
def test_factors_fit_a_sparse_chain_of_cells_with_extreme_rates(spark, length):
    rng = Random(5)
    sizes = [
        (10 ** rng.uniform(-3, 6), 10 ** rng.uniform(-2, 6)) for _ in range(length)
    ]
    rows = [
        (f"a{(n + 1) // 2}", f"b{n // 2}", None, *size) for n, size in enumerate(sizes)
    ]
    schema = "a string, b string, c string, hours double, minutes double"
    cells = spark.createDataFrame(rows, schema)
    fitted = fit_factors(cells, ["a", "b", "c"], "hours", "minutes").toPandas()
    for name in "ab":
        margins = fitted.groupby(name)[["expected", "minutes"]].sum()
        np.testing.assert_allclose(margins.expected, margins.minutes, 1e-7)


def test_factors_fit_high_cardinality_dimensions(spark):
    rng = Random(6)
    rows = [
        (str(rng.randrange(700)), str(rng.randrange(700)), 1.0, rng.uniform(1, 20))
        for _ in range(3000)
    ]
    cells = spark.createDataFrame(
        rows, "a string, b string, hours double, minutes double"
    )
    fitted = fit_factors(cells, ["a", "b"], "hours", "minutes").toPandas()
    for name in "ab":
        margins = fitted.groupby(name)[["expected", "minutes"]].sum()
        np.testing.assert_allclose(margins.expected, margins.minutes, 1e-7)


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_duration_model_beats_majority_baseline_on_held_out_titles(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result = title_duration_model(spark, data_dir)
    titles = result.toPandas()
    train = titles[titles.data_split == "train"]
    test = titles[(titles.data_split == "test") & (titles.record_count >= 20)]
    majority_class = train.known_duration.mode().min()
    accuracy = (test.predicted_duration == test.known_duration).mean()
    assert (
        len(test) >= 30
        and accuracy >= (test.known_duration == majority_class).mean() + 0.2
    )
    assert set(titles.predicted_duration) <= set(train.known_duration)
    assert_same_rows(title_duration_model(spark, data_dir), result)


def test_duration_model_predicts_slot_length_from_playback_patterns(spark, tmp_path):
    rng = Random(7)
    durations = {"t" * length: rng.choice([20, 60, 120]) for length in range(1, 61)}
    records = [
        make_record(
            title=title, num_views_started=int(n == 0), no_ads=rng.uniform(500, 660)
        )
        for title, minutes in durations.items()
        for _ in range(5)
        for n in range(minutes // 10 - rng.randrange(2))
    ]
    records += [
        make_record(title=title, with_ads=90_000, no_ads=90_000)
        for title in list(durations)[::7]
    ]
    lookup = [
        make_title_lookup_row(title.upper(), minutes)
        for title, minutes in list(durations.items())[:45]
    ]
    data_dir = write_tables(
        tmp_path, viewing_records=records + EDGE_CASE_RECORDS, title_durations=lookup
    )
    titles = title_duration_model(spark, data_dir).toPandas().set_index("display_name")
    assert titles.predicted_duration.notna().all()
    held_out = titles.loc[list(durations)].query("data_split != 'train'")
    assert len(held_out) == 24
    assert (held_out.predicted_duration == held_out.index.map(durations)).mean() >= 0.9


def test_held_out_and_conflicting_durations_are_excluded_from_training(spark, tmp_path):
    lookup = [
        make_title_lookup_row("ABC", 50),
        make_title_lookup_row("abc", 40),
        make_title_lookup_row("abcde", 90),
    ]
    lookup += [make_title_lookup_row("ab", 20), make_title_lookup_row("ab", 60)]
    records = [make_record(title=title) for title in ("abc", "abcde", "ab", "Ab", None)]
    data_dir = write_tables(tmp_path, viewing_records=records, title_durations=lookup)
    assert_same_rows(
        title_duration_model(spark, data_dir),
        [
            ("abc", 1, 40, "train", 40),
            ("abcde", 1, 90, "test", 40),
            ("ab", 2, None, "unlabelled", 40),
        ],
    )


def test_duration_model_predicts_a_training_label_when_features_are_identical(
    spark, tmp_path
):
    records = [
        make_record(title=title, no_ads=None, num_views_started=None) for title in "abc"
    ]
    lookup = [make_title_lookup_row("a", 20), make_title_lookup_row("b", 60)]
    data_dir = write_tables(tmp_path, viewing_records=records, title_durations=lookup)
    assert set(title_duration_model(spark, data_dir).toPandas().predicted_duration) <= {
        20,
        60,
    }


def test_exit_model_meets_auc_threshold_without_data_leakage(
    spark, large_dir, tmp_path
):
    members = (
        premium_exit_model(spark, large_dir).toPandas().set_index("adobe_tracking_id")
    )
    n_exited = members.exited.sum()
    n_retained = (~members.exited).sum()
    u_statistic = (
        members.exit_score.rank()[members.exited].sum() - n_exited * (n_exited + 1) / 2
    )
    assert n_exited >= 80 and u_statistic / (n_exited * n_retained) >= 0.6

    as_of_result = premium_exit_model(
        spark, copy_tables_as_of(date(2023, 7, 8), large_dir, tmp_path)
    )
    as_of_result = as_of_result.toPandas().set_index("adobe_tracking_id")
    np.testing.assert_allclose(
        as_of_result.exit_score[members.index], members.exit_score, atol=1e-9
    )


def test_members_similar_to_past_churners_score_highest(spark, tmp_path):
    records = list(EDGE_CASE_RECORDS)
    snapshots = [make_snapshot(None, date(2023, 7, 8))]
    for cutoff in (date(2023, 6, 10), date(2023, 7, 8)):
        for i in range(40):
            account, churned = f"{cutoff} {i}", i < 10
            outcome_tier = "premium" if churned else "Premium"
            snapshots += [make_snapshot(account, cutoff)] * 2
            snapshots += [
                make_snapshot(account, cutoff + timedelta(days=22), outcome_tier)
            ]
            ads = (6 if churned else 1) + i % 3
            records += [make_record(account=account, day=cutoff, ad_served=ads)] * 10
    data_dir = write_tables(tmp_path, viewing_records=records, account_days=snapshots)
    members = premium_exit_model(spark, data_dir).toPandas().sort_values("exit_score")
    assert list(members.exited) == [False] * 30 + [True] * 10


def test_exit_model_labels_and_scores_every_member(spark, awkward_dir):
    outcomes_sql = """
        SELECT adobe_tracking_id, NOT bool_or(report_date - DATE '2023-07-08' BETWEEN 22 AND 28)
        FROM account_days WHERE entitlement = 'Premium' AND adobe_tracking_id IS NOT NULL
        GROUP BY ALL HAVING bool_or(report_date = DATE '2023-07-08')"""
    members = premium_exit_model(spark, awkward_dir)
    assert_same_rows(members.drop("exit_score"), run_sql(outcomes_sql, awkward_dir))
    assert members.toPandas().exit_score.between(0, 1).all()
    with pytest.raises(ValueError, match="not yet known"):
        premium_exit_model(spark, awkward_dir, train_cutoff=date(2023, 6, 11))


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_segments_are_compact_and_assign_accounts_to_nearest_centroid(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    watch_time = run_sql(
        f"""SELECT adobe_tracking_id AS account, lower(content_types) AS label,
                   sum(num_seconds_played_with_ads) AS seconds
            FROM fact_history
            WHERE account IS NOT NULL AND num_seconds_played_with_ads > 0
              AND label IN {tuple(label.lower() for label in CONTENT_TYPES)}
            GROUP BY ALL""",
        data_dir,
    ).to_pandas()
    seconds = watch_time.pivot(
        index="account", columns="label", values="seconds"
    ).fillna(0)
    actual = (
        viewer_segments(spark, data_dir)
        .toPandas()
        .set_index("adobe_tracking_id")
        .sort_index()
    )
    assert list(actual.index) == list(seconds.index)
    np.testing.assert_allclose(actual.hours, seconds.sum(axis=1) / 3600)

    profiles = seconds.div(seconds.sum(axis=1), axis=0).to_numpy()
    centroids = np.array([profiles[actual.segment == n].mean(axis=0) for n in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[range(len(actual)), actual.segment]
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    assert (actual.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_segments_recover_synthetic_preferences(spark, tmp_path):
    rng = Random(8)
    preferences = {str(i): CONTENT_TYPES[i % 4] for i in range(120)}
    facts = [
        fact(account=None),
        fact(with_ads=-1),
        fact(with_ads=None),
        fact(content_types=""),
    ]
    for account, preference in preferences.items():
        facts.append(
            fact(account=account, content_types=preference.upper(), with_ads=5000)
        )
        facts.append(fact(account=account, with_ads=rng.uniform(1, 1000)))
    actual = viewer_segments(
        spark, write_tables(tmp_path, fact_history=facts)
    ).collect()
    pairs = {(preferences[row.adobe_tracking_id], row.segment) for row in actual}
    assert len(actual) == 120
    assert sorted(segment for _, segment in pairs) == [0, 1, 2, 3]


def test_accounts_with_identical_profiles_form_one_segment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, fact_history=[fact(account=name) for name in ("", "a")]
    )
    segments = viewer_segments(spark, data_dir).select("segment", "distance")
    assert_same_rows(segments, [(0, 0.0), (0, 0.0)])


def test_forecast_beats_recent_mean_without_data_leakage(spark, large_dir, tmp_path):
    result = ad_units_forecast(spark, large_dir)
    daily = result.toPandas()
    errors = (
        daily[["forecast_units", "baseline_units"]]
        .sub(daily.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert len(daily) == 42 and errors.forecast_units <= 0.9 * errors.baseline_units
    as_of_result = ad_units_forecast(
        spark, copy_tables_as_of(date(2023, 7, 22), large_dir, tmp_path)
    )
    assert_same_rows(as_of_result.drop("actual_units"), result.drop("actual_units"))


def test_forecast_captures_seasonality_and_trend_despite_an_outage(spark, tmp_path):
    def simulate_ad_units(day: date) -> float:
        return (100 + 20 * day.weekday()) * 1.01 ** (day - date(2023, 5, 1)).days

    ads = {
        day: simulate_ad_units(day)
        for day in DateRange(date(2023, 5, 1), date(2023, 7, 24))
    }
    ads[date(2023, 7, 18)] = 1.0
    records = [
        make_record(day=day, ad_viewed=n, device_name="Www") for day, n in ads.items()
    ]
    baseline = (
        sum(ads[day] for day in DateRange(date(2023, 6, 25), date(2023, 7, 22))) / 28
    )
    horizon = DateRange(date(2023, 7, 23), date(2023, 8, 5))
    assert_same_rows(
        ad_units_forecast(
            spark, write_tables(tmp_path, viewing_records=records + EDGE_CASE_RECORDS)
        ),
        [
            ("Web", day, ads.get(day, 0.0), baseline, simulate_ad_units(day))
            for day in horizon
        ]
        + [
            (devices, day, 0.0, 0.0, 0.0)
            for devices in ("TV", "Mobile")
            for day in horizon
        ],
    )


def test_regression_recovers_known_ad_effect_despite_account_and_week_confounders(
    spark, tmp_path
):
    rng = Random(6)
    saturdays = [date(2023, 7, 1) + timedelta(weeks=n) for n in range(5)]
    true_effects = {"Movies": -0.2, "TV": 0.0}
    records = list(EDGE_CASE_RECORDS)
    snapshots = []
    outcome_hours = Counter()
    for account in map(str, range(400)):
        snapshots += [make_snapshot(account, day) for day in saturdays]
        for genre, effect in true_effects.items():
            # Engaged viewers and later weeks have more ads and more hours: a spurious correlation.
            engagement, rate_shock = rng.uniform(0, 2), 0
            for week, day in enumerate(saturdays):
                hours = (
                    1.5
                    + engagement
                    + 0.1 * week
                    + effect * rate_shock
                    + rng.uniform(-0.5, 0.5)
                )
                outcome_hours[genre] += hours if week else 0
                rate_shock = rng.uniform(-2, 2)
                ad_share = (3 + 2 * engagement + 0.5 * week + rate_shock) / 60
                seconds = {
                    "no_ads": 3600 * hours,
                    "with_ads": 3600 * hours / (1 - ad_share),
                }
                dimensions = {"account": account, "display_primary_genre": genre}
                records.append(make_record(day=day, **dimensions, **seconds))
    data_dir = write_tables(tmp_path, viewing_records=records, account_days=snapshots)
    estimates = ad_rate_effect_on_viewing(spark, data_dir, rate_changes=[-2]).toPandas()
    estimates = estimates.set_index("content_types").rename({"TV-Others": "TV"})

    for genre, effect in true_effects.items():
        row = estimates.loc[genre]
        assert row.standard_error == pytest.approx(0.25 / math.sqrt(3 * 400), rel=0.15)
        assert row.hours_per_ad_minute == pytest.approx(
            effect, abs=3 * row.standard_error
        )
        assert row.weekly_hours == pytest.approx(outcome_hours[genre] / 4)
        assert row.hours_change == pytest.approx(-2 * 400 * row.hours_per_ad_minute)
        assert row.hours_change_low < row.hours_change < row.hours_change_high


def test_very_long_records_count_towards_weekly_hours(spark, tmp_path):
    records = [
        make_record(day=date(2023, 7, 2)),
        make_record(day=date(2023, 7, 15), with_ads=36_060, no_ads=36_000),
    ]
    effects = ad_rate_effect_on_viewing(
        spark, write_tables(tmp_path, viewing_records=records)
    )
    assert effects.first().weekly_hours == 10
