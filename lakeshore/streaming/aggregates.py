"""Running and windowed aggregates over decoded trips.

Each function maps a decoded-trip DataFrame to an aggregate and works the same
on a batch frame and on a stream, so a stream's result can be checked against
one batch run. No watermark is set by default: late rows always count and
state is kept; ``windowed_passengers`` takes one for long-running streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions import event_date


def passengers_by_location(trips: DataFrame) -> DataFrame:
    """Passengers per pickup zone text (NULL a group)."""
    return trips.groupBy("PULocationID").agg(F.sum("passenger_count").cast("bigint").alias("passenger_count"))


def vendor_average(trips: DataFrame) -> DataFrame:
    """Mean trip total per vendor text over rows with a total."""
    return trips.groupBy("VendorID").agg(F.avg("total_amount").alias("avg_amount"))


def payment_totals(trips: DataFrame) -> DataFrame:
    """Summed totals and count of non-NULL payment types per payment type."""
    return trips.groupBy("payment_type").agg(F.sum("total_amount").alias("total_amount"),
                                             F.count("payment_type").alias("payments"))


def vendor_daily(trips: DataFrame) -> DataFrame:
    """Per vendor and pickup day; each day stands alone."""
    return trips.groupBy("VendorID", event_date("tpep_pickup_datetime").alias("date")).agg(
        F.sum("passenger_count").cast("bigint").alias("total_passenger"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("total_amount").alias("total_amount"))


def route_traffic(trips: DataFrame) -> DataFrame:
    """Per (pickup zone, drop-off zone, pickup day): trips, trips with a passenger count, passengers."""
    return trips.groupBy("PULocationID", "DOLocationID", event_date("tpep_pickup_datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("passenger_count").alias("passenger_count"),
        F.sum("passenger_count").cast("bigint").alias("passengers"))


def windowed_passengers(trips: DataFrame, size: str = "10 seconds", slide: str | None = None,
                        watermark: str | None = None) -> DataFrame:
    """Passengers per pickup zone in windows of pickup time aligned to the epoch.

    Tumbling by default; ``slide`` makes them sliding. Rows without a pickup
    time are in no window. With ``watermark``, state older than the watermark
    is dropped and late rows beyond it no longer count.
    """
    ts = "tpep_pickup_datetime"
    rows = trips.filter(F.col(ts).isNotNull())
    if watermark:
        rows = rows.withWatermark(ts, watermark)
    win = F.window(ts, size, slide or size)
    return (rows.groupBy("PULocationID", win.alias("w"))
            .agg(F.sum("passenger_count").cast("bigint").alias("passenger_count"))
            .select("PULocationID", F.col("w.start").alias("start"), F.col("w.end").alias("end"),
                    "passenger_count"))
