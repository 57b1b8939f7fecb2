"""Test configurable labelling rules and defaulting the run date to today."""

import json
from datetime import timedelta

import pytest

from tests.building import (
    make_title_lookup_row,
    make_original_production,
    make_record,
    make_snapshot,
    write_tables,
)
from tests.comparing import assert_same_rows
from viewtally.cli import main
from viewtally.functions.dates import get_business_date
from viewtally.functions.rules import Rules
from viewtally.plans import backfills, builds, maintenance

LABELS = ("devices", "content_types", "set_duration")


@pytest.fixture
def data_dir(tmp_path) -> str:
    genres = {"display_primary_genre": "Sports", "display_secondary_genre": "Sport"}
    sports_record = make_record(device_name="Pad", **genres)
    return write_tables(
        tmp_path / "in",
        viewing_records=[sports_record],
        account_days=[make_snapshot()],
        title_durations=[make_title_lookup_row("show", 55)],
    )


def test_rules_file_applies_only_to_current_build(
    spark, data_dir, out_dir, tmp_path, stored
):
    settings = {
        "device_names": {"Mobile": ["Pad"]},
        "tv_genres": ["sports"],
        "duration_corrections": {"55": 60},
        "spellings": {"TV-Sports": "Sport"},
    }
    (tmp_path / "rules.json").write_text(json.dumps(settings))
    options = ["--out-dir", out_dir, "--rules", f"{tmp_path}/rules.json"]
    main(["dash_build_from_user_rules", data_dir, *options])
    assert_same_rows(
        stored("daily_dash").read().select(*LABELS), [("Mobile", "Sport", "60-89")]
    )
    default_dash_df = builds.dash_build_from_user_rules(spark, data_dir, out_dir)
    assert_same_rows(default_dash_df.select(*LABELS), [("TV", "TV-Others", "55")])


def test_main_build_and_lookup_fix_accept_custom_rules(spark, data_dir):
    rules = Rules(
        tv_genres=("tv", "sports"), duration_corrections={55: 60}, device_names={}
    )
    maintenance.lookup_duration_fix(spark, data_dir, data_dir, rules=rules)
    dash_df = builds.main_build_run(spark, data_dir, rules=rules)
    assert_same_rows(dash_df.select(*LABELS), [("TV", "TV-Sports", 60)])


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"colours": []}, "unknown settings: colours"),
        ({"tv_genres": "tv"}, "wrong form: tv_genres"),
        ({"duration_ranges": {"20": 39}}, "wrong form: duration_ranges"),
        ({"tv_genres": ["Sports"]}, "not in lower case: Sports"),
        ({"device_names": {"Web": ["Www"], "Mobile": ["Www"]}}, "several classes: Www"),
        ({"duration_corrections": {"50": 40, "40": 20}}, "slip and a correction: 40"),
        ({"spellings": {"Radio": "Audio"}}, "unknown content types: Radio"),
        ({"spellings": {"TV-Kids": "movies"}}, "several content types: movies"),
    ],
)
def test_rejects_invalid_and_conflicting_settings(settings, message):
    with pytest.raises(ValueError, match=message):
        Rules.from_settings(settings)


def test_backfill_defaults_to_yesterday_and_current_week_originals(spark, tmp_path):
    yesterday = get_business_date() - timedelta(days=1)
    data_dir = write_tables(
        tmp_path,
        viewing_records=[make_record(day=yesterday), make_record()],
        account_days=[make_snapshot(day=yesterday), make_snapshot()],
        original_programs=[make_original_production("show", yesterday)],
    )
    dash_df = backfills.dash_backfill_day(spark, data_dir)
    assert_same_rows(
        dash_df.select("adobe_date", "content_types"), [(yesterday, "TV-Originals")]
    )
