"""Fleet reports built from the trip, zone and invoice tables.

Each report aggregates partially before its shuffle, so the busiest pickup
zone or the largest country costs no more than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import hour_bucket
from lakeshore.plans.retail import invoice_time
from lakeshore.plans.trips import enrich_zones
from lakeshore.sources.files import read_table_file


def borough_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, fares and totals per pickup borough, for trips whose both zones are known."""
    enriched = enrich_zones(trips.select("tripID", "PULocationID", "DOLocationID", "fare_amount", "total_amount"),
                            zones)
    return (enriched.groupBy(F.col("PUBorough").alias("borough"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fares"),
                 F.sum("total_amount").alias("totals"))
            .orderBy(F.col("totals").desc_nulls_last()))


def zone_hourly_demand(trips: DataFrame, width: int = 4) -> DataFrame:
    """Trips and passengers per pickup zone and band of the pickup hour (UTC)."""
    band = hour_bucket("tpep_pickup_datetime", width).alias("hour_bucket")
    return (trips.filter(F.col("tpep_pickup_datetime").isNotNull())
            .groupBy("PULocationID", band)
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").cast("bigint").alias("passengers")))


def country_revenue(lines: DataFrame) -> DataFrame:
    """Sales and cancellations per country: line counts and value (quantity × unit price).

    Lines with a negative quantity are cancellations; every line counts once,
    repeats included, whatever its date.
    """
    value = F.col("Quantity").cast("double") * F.col("UnitPrice")
    cancelled = F.col("Quantity") < 0
    return lines.groupBy("Country").agg(
        F.count(F.when(~cancelled, 1)).alias("sale_lines"),
        F.sum(F.when(~cancelled, value)).alias("sales"),
        F.count(F.when(cancelled, 1)).alias("cancel_lines"),
        F.sum(F.when(cancelled, value)).alias("cancellations"),
        F.min(invoice_time()).alias("first_invoice"), F.max(invoice_time()).alias("last_invoice"))


def borough_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fares and totals per pickup borough."""
    return borough_revenue(read_table_file(spark, data_dir, "trips"), read_table_file(spark, data_dir, "taxi_zones"))


def zone_hourly_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and passengers per pickup zone and four-hour band."""
    return zone_hourly_demand(read_table_file(spark, data_dir, "trips"))


def country_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and cancellations per country."""
    return country_revenue(read_table_file(spark, data_dir, "invoice_lines"))
