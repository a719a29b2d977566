"""Hourly demand of each pickup zone, forecast from the months before to plan the fleet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.files import read_table_file

HOUR = dt.timedelta(hours=1)


def moment(at: dt.datetime) -> Column:
    """The clock time ``at`` in the session's time zone."""
    return F.lit(str(at)).cast("timestamp")


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone and hour; trips without a pickup time are left out."""
    return (trips.filter("tpep_pickup_datetime is not null")
            .groupBy("PULocationID", F.date_trunc("hour", "tpep_pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips")))


def weekday_factors(history: DataFrame, since: dt.datetime, cutoff: dt.datetime, damping: float = 200.0) -> DataFrame:
    """How far all zones together depart from the usual number of trips at an hour on each weekday: 168 rows.

    A factor is drawn towards 1 as if ``damping`` usual trips had been seen besides, so few trips make no pattern.
    """
    days = F.explode(F.sequence(F.lit(since.date()), F.lit((cutoff - HOUR).date())))
    calendar = history.sparkSession.range(1).select(days.alias("day")).groupBy(F.weekday("day").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"))
    seen = history.groupBy(F.weekday("hour").alias("weekday"), F.hour("hour").alias("clock")).agg(F.sum("trips").alias("trips"))
    usual = seen.groupBy("clock").agg((F.sum("trips") / F.lit(float((cutoff - since).days))).alias("daily"))
    grid = (usual.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6)))).join(calendar, "weekday")
            .join(seen, ["weekday", "clock"], "left").fillna(0, ["trips"]))
    expected = F.col("daily") * F.col("days")
    return grid.select("weekday", "clock", ((F.col("trips") + damping) / (expected + damping)).alias("factor"))


def forecast(trips: DataFrame, since: dt.datetime, cutoff: dt.datetime, until: dt.datetime) -> DataFrame:
    """Trips of every pickup zone and hour from ``cutoff`` to ``until``: as forecast, and as they came.

    The forecast is the zone's mean at that hour of day from ``since`` to ``cutoff``, times the factor of the weekday.
    Nothing after the cutoff shapes it. Hours and zones without trips have rows too.
    """
    pickups = hourly_pickups(trips)
    at = F.col("hour")
    history = pickups.filter((at >= moment(since)) & (at < moment(cutoff)))
    usual = history.groupBy("PULocationID", F.hour("hour").alias("clock")).agg(
        (F.sum("trips") / F.lit(float((cutoff - since).days))).alias("daily"))
    # A zone has one row for each hour to forecast, whatever the number of its trips.
    hours = F.explode(F.sequence(moment(cutoff), moment(until - HOUR), F.expr("interval 1 hour")))
    grid = trips.select("PULocationID").distinct().select("PULocationID", hours.alias("hour")).withColumns(
        {"clock": F.hour("hour"), "weekday": F.weekday("hour")})
    known = grid.join(usual, ["PULocationID", "clock"], "left").join(
        F.broadcast(weekday_factors(history, since, cutoff)), ["weekday", "clock"], "left")
    return known.join(pickups, ["PULocationID", "hour"], "left").select(
        "PULocationID", "hour", F.coalesce("trips", F.lit(0)).alias("trips"),
        (F.coalesce("daily", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("forecast"))


def forecast_job(spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2019, 1, 1),
                 cutoff: dt.datetime = dt.datetime(2019, 12, 1), until: dt.datetime = dt.datetime(2020, 1, 1)) -> DataFrame:
    """Forecast December 2019 from the months before. The times are in the session's time zone, UTC by default."""
    return forecast(read_table_file(spark, data_dir, "trips"), since, cutoff, until)
