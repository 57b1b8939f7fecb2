"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.building import make_title_lookup_row, write_tables
from tests.comparing import to_sorted_rows
from viewtally.cli import build_parser, main
from viewtally.functions.dates import DateRange, get_business_date
from viewtally.jobs import discover_jobs
from viewtally.operators.cells import HoursBasis


def parse_command_line(line: str):
    return build_parser().parse_args(line.split())


def test_every_job_is_listed_and_has_help_text(capsys):
    parser = build_parser()
    for name in discover_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "folder of the input tables" in capsys.readouterr().out


def test_options_are_parsed_to_parameter_types():
    options = parse_command_line(
        "dash_replace_days in --days 2023-01-01..2023-01-03 --hours-basis no_ads --run-day today"
    )
    assert options.days == DateRange(date(2023, 1, 1), date(2023, 1, 3))
    assert options.hours_basis is HoursBasis.NO_ADS
    assert options.run_day == get_business_date()
    assert parse_command_line(
        "ad_rate_effect_on_viewing in --rate-changes -1 0.5"
    ).rate_changes == [-1, 0.5]


@pytest.mark.parametrize(
    "option", ["--days 2023-01-03..2023-01-01", "--hours-basis some"]
)
def test_rejects_invalid_options(option):
    with pytest.raises(SystemExit, match="2"):
        parse_command_line(f"dash_replace_days in {option}")


def test_result_is_printed_or_saved(spark, tmp_path, out_dir, capsys):
    data_dir = write_tables(
        tmp_path / "in", title_durations=[make_title_lookup_row("Show", 50)]
    )
    main(["lookup_duration_fix", data_dir, "--out-dir", out_dir])
    assert "Show|" in capsys.readouterr().out
    main(["lookup_duration_fix", data_dir, "--save-to", str(tmp_path / "result")])
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("Show", 40)
    ]


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("weekly_top_titles", "fact_history.parquet holds no data files"),
        (
            "dash_backfill_missing_days --days-per-commit -1",
            "must be at least 1, not -1",
        ),
        ("approx_heavy_titles --share 0", "must be above 0"),
        ("fact_table_build --run-at 2023-06-06", "needs a time zone"),
    ],
)
@pytest.mark.usefixtures("spark")
def test_validation_failure_prints_single_line_error(
    tmp_path, capsys, command, message
):
    with pytest.raises(SystemExit, match="1"):
        main([*command.split(), str(tmp_path)])
    (line,) = capsys.readouterr().err.splitlines()
    assert message in line
