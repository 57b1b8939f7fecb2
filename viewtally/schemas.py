"""Table schema definitions and schema validation."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ACCOUNT = "adobe_tracking_id"
DAY = "adobe_date"
TITLE = "display_name"
WITH_ADS = "num_seconds_played_with_ads"
NO_ADS = "num_seconds_played_no_ads"

_STRING = StringType()
_DATE = DateType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP_NTZ = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a table has a missing column, an unexpected column or a type mismatch."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


VIEWING_RECORDS = _build_schema(
    adobe_tracking_id=_STRING,
    adobe_date=_DATE,
    device_name=_STRING,
    display_primary_genre=_STRING,
    display_secondary_genre=_STRING,
    num_views_started=_LONG,
    franchise=_STRING,
    display_name=_STRING,
    ad_viewed=_DOUBLE,
    ad_served=_DOUBLE,
    promo_length=_DOUBLE,
    promo_video_position=_STRING,
    num_seconds_played_with_ads=_DOUBLE,
    num_seconds_played_no_ads=_DOUBLE,
    consumption_type_detail=_STRING,
    event_time=_TIMESTAMP_NTZ,
    loaded_at=_TIMESTAMP_NTZ,
)

ACCOUNT_DAYS = _build_schema(
    adobe_tracking_id=_STRING, report_date=_DATE, entitlement=_STRING
)

TITLE_DURATIONS = _build_schema(display_name=_STRING, set_duration=_INT)

ORIGINAL_PROGRAMS = _build_schema(program=_STRING, base_date=_DATE)

ERASURE_REQUESTS = _build_schema(adobe_tracking_id=_STRING, request_date=_DATE)

FACTS = _build_schema(
    adobe_tracking_id=_STRING,
    adobe_date=_DATE,
    week=_INT,
    devices=_STRING,
    display_primary_genres=_STRING,
    primary_genre=_STRING,
    secondary_genre=_STRING,
    num_views_started=_LONG,
    display_secondary_genre=_STRING,
    franchise=_STRING,
    display_name=_STRING,
    set_duration=_INT,
    ad_viewed=_DOUBLE,
    ad_served=_DOUBLE,
    promo_length=_DOUBLE,
    silver_ad_duration=_STRING,
    ad_pod_name=_STRING,
    num_seconds_played_with_ads=_DOUBLE,
    num_seconds_played_no_ads=_DOUBLE,
    content_types=_STRING,
    account_entitlement=_STRING,
    ad_time_watched=_DOUBLE,
)

DAILY_DASH = _build_schema(
    adobe_date=_DATE,
    account_entitlement=_STRING,
    week=_INT,
    set_duration=_INT,
    devices=_STRING,
    primary_genre=_STRING,
    content_types=_STRING,
    ad_pod_name=_STRING,
    content_start=_LONG,
    ad_unit=_DOUBLE,
    ad_minutes_watched=_DOUBLE,
    hours_watched=_DOUBLE,
)

# Daily dashboard schema after set_duration is migrated to string ranges.
RANGED_DAILY_DASH = StructType(
    [field for field in DAILY_DASH if field.name != "set_duration"]
    + [StructField("set_duration", _STRING)]
)

TABLES = {
    "viewing_records": VIEWING_RECORDS,
    "account_days": ACCOUNT_DAYS,
    "title_durations": TITLE_DURATIONS,
    "original_programs": ORIGINAL_PROGRAMS,
    "fact_history": FACTS,
    "facts": FACTS,
    "daily_dash": DAILY_DASH,
    "erasure_requests": ERASURE_REQUESTS,
}


def has_duration_ranges(schema: StructType) -> bool:
    """Return whether ``set_duration`` contains string ranges rather than minutes."""
    return _types_by_name(schema).get("set_duration") == _STRING.simpleString()


def require_columns(
    table: str, actual: StructType, expected: StructType, *, allow_extra: bool = False
) -> None:
    """Raise ``SchemaError`` unless ``actual`` has the expected columns, ignoring order and case."""
    actual_types = _types_by_name(actual)
    expected_types = _types_by_name(expected)
    errors = [
        f"{name} is missing" for name in expected_types if name not in actual_types
    ]
    errors += [
        f"{name} is {actual_types[name]}, not {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name, data_type) != data_type
    ]
    if not allow_extra:
        errors += [
            f"{name} is not expected"
            for name in actual_types
            if name not in expected_types
        ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def _types_by_name(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}
