"""Tests comparing sketch estimates and samples with exact counts."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.building import make_record, write_tables
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from viewtally.plans.loads import account_sample_extract
from viewtally.reports import estimates
from viewtally.schemas import VIEWING_RECORDS
from viewtally.sources import Warehouse


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_reach_is_close(estimated, exact) -> None:
    """Assert that estimated account counts (last column) are within tolerance of exact counts."""
    estimated, exact = (
        {row[:-1]: row[-1] for row in to_sorted_rows(rows)}
        for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(3, 0.15 * count) for error, count in errors)
    assert sum(error <= max(2, 0.05 * count) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_title_reach(spark, data_dir):
    exact_sql = """
        SELECT display_name, sum(ad_viewed), count(DISTINCT adobe_tracking_id) FROM ${on_demand}
        WHERE ad_viewed > 0 AND display_name IS NOT NULL GROUP BY ALL"""
    actual = estimates.approx_title_reach(spark, data_dir)
    assert_reach_is_close(actual.drop("frequency"), run_sql(exact_sql, data_dir))


def test_empty_account_id_counts_toward_reach(spark, tmp_path):
    data_dir = write_tables(tmp_path, viewing_records=[make_record(account="")] * 2)
    assert_same_rows(
        estimates.approx_title_reach(spark, data_dir), [("show", 4.0, 1, 4.0)]
    )


def test_reach_by_period_uses_stored_sketches(spark, data_dir, out_dir):
    exact_sql = """
        SELECT unnest(['week', 'month', 'all']) AS period,
               unnest([${week_start}, date_trunc('month', adobe_date)::DATE, NULL]) AS start, *
        FROM fact_history WHERE adobe_tracking_id IS NOT NULL"""
    exact_sql = f"""
        SELECT period, start, devices, count(*), count(DISTINCT adobe_tracking_id)
        FROM ({exact_sql}) GROUP BY ALL"""
    actual = estimates.approx_reach_from_daily_summaries(spark, data_dir, out_dir)
    assert all("/daily_audiences/" in file for file in actual.inputFiles())
    assert_reach_is_close(actual, run_sql(exact_sql, data_dir))


def test_ad_time_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = """
        SELECT lower(content_types), ad_pod_name, list(ad_time_watched ORDER BY ad_time_watched)
        FROM fact_history WHERE ad_time_watched > 0 GROUP BY ALL"""
    groups = {
        (label, pod): values
        for label, pod, values in to_sorted_rows(run_sql(exact_sql, data_dir))
    }
    actual = to_sorted_rows(estimates.approx_ad_time_quantiles(spark, data_dir))
    assert len(actual) == len(groups)
    for label, pod, count, *quantiles in actual:
        values = groups[label, pod]
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values
            assert bisect_left(values, value) / count <= probability + 0.005
            assert bisect_right(values, value) / count >= probability - 0.005


def test_heavy_hitters_include_all_frequent_titles_and_exclude_rare_titles(
    spark, data_dir
):
    exact_sql = """
        SELECT devices, display_name, count(*), sum(count(*)) OVER (PARTITION BY devices)::BIGINT
        FROM ${on_demand} WHERE display_name IS NOT NULL GROUP BY devices, display_name"""
    counts = {row[:2]: row[2:] for row in to_sorted_rows(run_sql(exact_sql, data_dir))}
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_rows(estimates.approx_heavy_titles(spark, data_dir))
    }
    assert {
        key for key, (count, total) in counts.items() if count >= 0.01 * total
    } <= actual.keys()
    for key, (class_records, estimate) in actual.items():
        count, total = counts[key]
        assert class_records == total
        assert count >= 0.005 * total and abs(estimate - count) <= 0.0025 * total


def test_sampled_accounts_keep_all_their_records(spark, data_dir, out_dir):
    exact_sql = (
        "SELECT adobe_tracking_id, count(*), sum(ad_viewed), ${hours} FROM ${on_demand}"
    )
    accounts = {
        row[0]: row
        for row in to_sorted_rows(run_sql(f"{exact_sql} GROUP BY ALL", data_dir))
    }
    actual = to_sorted_rows(account_sample_extract(spark, data_dir, out_dir))
    assert abs(len(actual) - 0.1 * len(accounts)) <= 1 + 1.2 * math.sqrt(len(accounts))
    assert_same_rows(actual, [accounts[row[0]] for row in actual])
    assert (
        Warehouse(spark, out_dir).table("sampled_viewing").schema.names
        == VIEWING_RECORDS.names
    )


def test_account_sampling_is_deterministic_given_share_and_seed(spark, small_dir):
    def sample_account_ids(**options) -> set[str]:
        return {
            row[0]
            for row in to_sorted_rows(
                account_sample_extract(spark, small_dir, **options)
            )
        }

    default_ids = sample_account_ids()
    assert (
        set()
        == sample_account_ids(share=0)
        < default_ids
        == sample_account_ids()
        < sample_account_ids(share=0.5)
    )
    assert sample_account_ids(seed=1) != default_ids
