"""Forecast of ad views for inventory planning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.dates import DateRange, get_business_date
from viewtally.functions.labels import DEVICE_CLASSES
from viewtally.operators.viewing import on_demand
from viewtally.schemas import DAY
from viewtally.sources import read_table

_BASELINE_DAYS = 28

# Lag used to measure growth, in whole weeks so that the same weekday is compared.
_GROWTH_SPAN_DAYS = 28


def ad_units_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | None = None,
    horizon_days: int = 14,
    level_weeks: int = 8,
) -> DataFrame:
    """Forecast daily ad views per device class after ``cutoff`` from weekly seasonality and trend.

    Growth is the median four-week change over the full history. Each weekday's level is the median
    of its last ``level_weeks`` values, adjusted for that growth. Medians make both robust to
    outages and premieres. ``baseline_units`` (the mean of the last four weeks) and
    ``actual_units`` are included for comparison. ``cutoff`` defaults to yesterday.
    """
    cutoff = cutoff or get_business_date() - timedelta(days=1)
    forecast_dates = DateRange(
        cutoff + timedelta(days=1), cutoff + timedelta(days=horizon_days)
    )
    date_spine = (
        spark.range(1)
        .select(F.explode(F.lit(list(DEVICE_CLASSES))).alias("devices"))
        .withColumn(DAY, F.explode(F.lit(list(forecast_dates))))
    )
    daily = (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .select("devices", DAY, "ad_viewed")
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("devices", DAY)
        .agg(F.zeroifnull(F.sum("ad_viewed")).alias("actual_units"))
        .withColumn("ahead", F.datediff(DAY, F.lit(cutoff)))
    )

    units = F.col("actual_units")
    days_ahead = F.col("ahead")
    by_device = Window.partitionBy("devices")
    by_weekday = Window.partitionBy("devices", F.dayofweek(DAY))
    lag_window = by_device.orderBy("ahead").rangeBetween(
        -_GROWTH_SPAN_DAYS, -_GROWTH_SPAN_DAYS
    )
    log_units = F.when((days_ahead <= 0) & (units > 0), F.log(units))
    trend = F.col("growth") * days_ahead

    def in_lookback(n_days: int, value: Column) -> Column:
        return F.when(days_ahead.between(1 - n_days, 0), value)

    baseline = (
        F.zeroifnull(F.sum(in_lookback(_BASELINE_DAYS, units)).over(by_device))
        / _BASELINE_DAYS
    )
    level = F.median(in_lookback(7 * level_weeks, log_units - trend)).over(by_weekday)
    return (
        daily.withColumn("change", log_units - F.max(log_units).over(lag_window))
        .withColumn(
            "growth",
            F.zeroifnull(F.median("change").over(by_device)) / _GROWTH_SPAN_DAYS,
        )
        .withColumn("baseline_units", baseline)
        .withColumn("forecast_units", F.zeroifnull(F.exp(level + trend)))
        .filter(days_ahead.between(1, horizon_days))
        .select("devices", DAY, "actual_units", "baseline_units", "forecast_units")
    )
