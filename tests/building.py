"""Builders for small input tables. Rows have defaults, so tests set only the relevant fields."""

from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from viewtally.schemas import TABLES

INPUT_TABLES = [name for name in TABLES if name != "facts"]

AUGUST_1 = date(2023, 8, 1)

_COLUMN_ALIASES = {
    "account": "adobe_tracking_id",
    "day": "adobe_date",
    "title": "display_name",
    "with_ads": "num_seconds_played_with_ads",
    "no_ads": "num_seconds_played_no_ads",
}

_PLAYBACK_DEFAULTS = {
    "account": "a",
    "day": AUGUST_1,
    "display_secondary_genre": "Drama",
    "num_views_started": 1,
    "ad_viewed": 2,
    "ad_served": 2,
    "promo_length": 30,
    "with_ads": 660,
    "no_ads": 600,
}


def make_record(**values) -> dict:
    """Build a viewing record."""
    defaults = {
        "device_name": "Smart Tv",
        "display_primary_genre": "TV",
        "title": "Show",
        "promo_video_position": "Preroll",
        "consumption_type_detail": "VOD",
        "event_time": datetime(2023, 8, 1, 20),
        "loaded_at": datetime(2023, 8, 1, 21),
    }
    return _expand_column_aliases({**_PLAYBACK_DEFAULTS, **defaults, **values})


def fact(**values) -> dict:
    """Build a fact table row."""
    defaults = {
        "week": 31,
        "devices": "TV",
        "display_primary_genres": "Tv",
        "primary_genre": "drama",
        "secondary_genre": "Others",
        "title": "show",
        "silver_ad_duration": "30S",
        "ad_pod_name": "Preroll",
        "content_types": "TV-Others",
        "account_entitlement": "Premium",
        "ad_time_watched": 60,
    }
    return _expand_column_aliases({**_PLAYBACK_DEFAULTS, **defaults, **values})


def cell(**values) -> dict:
    """Build a daily dashboard row."""
    defaults = {
        "day": AUGUST_1,
        "account_entitlement": "Premium",
        "week": 31,
        "set_duration": 40,
        "devices": "Web",
        "primary_genre": "news",
        "content_types": "TV-Others",
        "content_start": 7,
        "hours_watched": 1.5,
    }
    return _expand_column_aliases({**defaults, **values})


def make_snapshot(
    account: str | None = "a", day: date = AUGUST_1, tier: str | None = "Premium"
) -> dict:
    """Build an account tier snapshot row."""
    return {"adobe_tracking_id": account, "report_date": day, "entitlement": tier}


def make_title_lookup_row(title: str | None, minutes: int | None) -> dict:
    """Build a title lookup row."""
    return {"display_name": title, "set_duration": minutes}


def make_original_production(program: str | None, day: date | None) -> dict:
    """Build a row of the original productions table."""
    return {"program": program, "base_date": day}


def make_erasure_request(account: str | None) -> dict:
    """Build an erasure request row."""
    return {"adobe_tracking_id": account, "request_date": AUGUST_1}


def create_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Return rows as a DataFrame with the declared schema of an input table."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables and return their directory. Omitted tables are written empty."""
    for table_name in INPUT_TABLES:
        append_input_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def append_input_file(
    data_dir: Path | str, table_name: str, rows: Sequence[dict]
) -> Path:
    """Append a Parquet part file to an input table and return its path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(table_name, rows), part_file)
    return part_file


def _to_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def _expand_column_aliases(row: dict) -> dict:
    return {_COLUMN_ALIASES.get(name, name): value for name, value in row.items()}
