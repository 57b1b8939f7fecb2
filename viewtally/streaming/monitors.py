"""Streaming jobs that monitor ad delivery."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.dates import time_bucket
from viewtally.functions.measures import (
    SECONDS_PER_HOUR,
    ad_seconds,
    ad_units,
    hours,
    record_count,
    sums,
)
from viewtally.functions.numbers import ratio_or_zero
from viewtally.operators.joins import prefilter_by_keys
from viewtally.operators.merges import upsert
from viewtally.operators.tiers import ACCOUNT_DAY
from viewtally.operators.timelines import find_threshold_crossings
from viewtally.operators.viewing import is_reportable, on_demand
from viewtally.schemas import WITH_ADS
from viewtally.sources import Mark, StoredTable, Warehouse, days_in
from viewtally.streaming.runner import StreamInputs, with_batch_cache

_HOURLY_KEYS = ("hour_start", "devices")
_HOURLY_MEASURES = ("ad_viewed", WITH_ADS)


def stream_hourly_ad_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_delay_hours: int = 24,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``hourly_ad_rates`` with ads per viewing hour, by event hour and device class.

    Records with a null timestamp or a load delay over ``max_delay_hours`` are quarantined in
    ``set_aside_viewing``. Lateness is evaluated per record, as a watermark would make it depend on
    batch boundaries. The rest are aggregated into ``hourly_ad_totals``, whose size depends on the
    time range rather than the record count.
    """
    warehouse = Warehouse(spark, out_dir)
    inputs = StreamInputs(spark, data_dir, files_per_batch)
    rates = warehouse.table("hourly_ad_rates")
    quarantine = warehouse.table("set_aside_viewing")
    totals = warehouse.table("hourly_ad_totals")
    stream_df = inputs.read("viewing_records")
    delay = F.col("loaded_at") - F.col("event_time")
    is_quarantined = delay.isNull() | (delay > F.lit(timedelta(hours=max_delay_hours)))

    def update_rates(batch_df: DataFrame, mark: Mark) -> None:
        # No totals means the stream is starting from its first file, so reset the quarantine table.
        write_quarantine = quarantine.append if totals.exists() else quarantine.replace
        write_quarantine(
            batch_df.filter(F.isnotnull("set_aside")).select("set_aside.*"), mark
        )
        totals_df = (
            batch_df.filter(F.isnull("set_aside"))
            .groupBy(
                time_bucket("event_time", SECONDS_PER_HOUR).alias("hour_start"),
                "devices",
            )
            .agg(record_count(), *sums(*_HOURLY_MEASURES))
        )
        if totals.exists():
            combined_df = totals_df.unionByName(totals.read())
            totals_df = combined_df.groupBy(*_HOURLY_KEYS).agg(
                *sums("record_count", *_HOURLY_MEASURES)
            )
        stored_df = totals.replace(totals_df, mark).read()
        hourly_df = stored_df.groupBy(*_HOURLY_KEYS).agg(
            *sums("record_count"), ad_units(), hours()
        )
        rates.replace(
            hourly_df.withColumn("ads_per_hour", ratio_or_zero("ad_units", "hours")),
            mark,
        )

    # Only the few quarantined records retain all their columns, which keeps cached batches small.
    flagged_df = stream_df.withColumn(
        "set_aside", F.when(is_quarantined, F.struct(*stream_df.columns))
    )
    pruned_df = on_demand(flagged_df).select(
        "event_time", "devices", *_HOURLY_MEASURES, "set_aside"
    )
    inputs.drain(
        pruned_df,
        warehouse.checkpoint("hourly_ad_totals"),
        with_batch_cache(update_rates),
    )
    return rates.read()


def stream_ad_cap_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cap_seconds: float = 600,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain one alert in ``ad_cap_alerts`` per account and day whose ad time exceeds the cap.

    A late record can change when the cap was crossed, so all ad breaks are stored in ``ad_breaks``
    and alerts are recomputed for the account-days in each batch. If the cap has changed since the
    last run, all alerts are recomputed.
    """
    warehouse = Warehouse(spark, out_dir)
    inputs = StreamInputs(spark, data_dir, files_per_batch)
    ad_breaks = warehouse.table("ad_breaks")
    alerts = warehouse.table("ad_cap_alerts")

    def build_alerts(df: DataFrame) -> DataFrame:
        crossings_df = find_threshold_crossings(
            df, ACCOUNT_DAY, "event_time", "ad_seconds", cap_seconds
        )
        return crossings_df.withColumnRenamed("event_count", "break_count")

    def update_alerts(batch_df: DataFrame, mark: Mark) -> None:
        days = days_in(batch_df)
        has_existing_breaks = ad_breaks.has_any_of(days)
        affected_df = ad_breaks.append(batch_df, mark).read(days)
        if has_existing_breaks:
            affected_df = prefilter_by_keys(affected_df, batch_df, ACCOUNT_DAY)
        # The upsert is idempotent, so the first one commits the cap mark instead of the batch mark.
        upsert(
            alerts,
            build_alerts(affected_df),
            ACCOUNT_DAY,
            days,
            mark if alerts.exists() else cap_mark,
        )

    cap_mark = _cap_mark(alerts, cap_seconds)
    if alerts.exists() and not alerts.has(cap_mark):
        alerts.replace(build_alerts(ad_breaks.read()), cap_mark)

    stream_df = (
        inputs.read("viewing_records")
        .filter(is_reportable() & (ad_seconds() > 0) & F.col("event_time").isNotNull())
        .select(*ACCOUNT_DAY, "event_time", ad_seconds().alias("ad_seconds"))
    )
    inputs.drain(
        stream_df,
        warehouse.checkpoint("ad_cap_alerts"),
        with_batch_cache(update_alerts),
    )
    return alerts.read()


def _cap_mark(alerts: StoredTable, cap_seconds: float) -> Mark:
    """Return a mark that versions the cap. It is already committed only if the cap is unchanged."""
    latest_position = alerts.latest_position("cap/")
    mark = Mark(f"cap/{float(cap_seconds)}", latest_position)
    return mark if alerts.has(mark) else Mark(mark.source, latest_position + 1)
