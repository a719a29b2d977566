"""Taxi-trip analytics: cleaning, repairs, calendar parts, joins and aggregates.

Trips are the fact table. ``PULocationID`` is skewed (one zone holds about a
tenth of all trips), so every aggregate on it runs partial aggregation before
the shuffle, and the zone lookup is broadcast behind a row-count check rather
than joined by shuffling trips on the zone id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import absolute, date_parts, duration_seconds, hour_bucket, round_bucket, speed, to_messages
from lakeshore.operators.cleaning import conditional_mean, reconcile, recompute_total, rows_with_nulls
from lakeshore.operators.relational import (broadcast_if_small, frequency, join, representatives, summarize,
                                            top_groups, top_k)
from lakeshore.session import new_work_dir, work_root
from lakeshore.sinks import write_path
from lakeshore.sources.files import read_table_file
from lakeshore.sources.schemas import FARE_PARTS, TRIP_COLUMNS

TIME_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table of a data folder."""
    return read_table_file(spark, data_dir, "trips")


# Cleaning ---------------------------------------------------------------------------------------------


def cleaning_rules() -> list:
    """Why a trip leaves the cleaned set, in the order the reasons are checked."""
    return [
        ("null_time", F.col("tpep_pickup_datetime").isNull() | F.col("tpep_dropoff_datetime").isNull()),
        ("zero_passengers", F.col("passenger_count") == 0),
        ("null_passengers", F.col("passenger_count").isNull()),
    ]


def clean_trips(trips: DataFrame, upper: float = 100, repair: bool = True, parts: list[str] | None = None,
                how: str = "any") -> DataFrame:
    """Trips ready for modelling.

    Fares above ``upper`` become the mean of the fares in ``(0, upper]`` of the
    whole input; the total is recomputed from its parts (each counted once
    unless ``parts`` repeats one); trips missing a time (``how="any"``: either
    time, ``"all"``: both) or with zero or unknown passengers are dropped.
    """
    out = trips
    if repair:
        mean = conditional_mean(trips, "fare_amount", 0, upper)
        out = out.withColumn("fare_amount", F.when(F.col("fare_amount") > F.lit(upper), mean)
                             .otherwise(F.col("fare_amount")))
    out = recompute_total(out, parts or FARE_PARTS, "total_amount")
    out = out.dropna(how=how, subset=TIME_COLUMNS)
    out = out.filter(F.col("passenger_count").isNotNull() & (F.col("passenger_count") != 0))
    return out.select(*trips.columns)


def clean_trips_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean the trip table into a Parquet folder.

    Without ``out``, the job's own folder in the work area is replaced on each
    run; a folder given by the caller must not exist yet.
    """
    path = out or f"{work_root(spark)}/trips_clean"
    write_path(clean_trips(load_trips(spark, data_dir)), path, mode="overwrite" if out is None else "errorifexists")
    return spark.read.parquet(path)


def reconcile_cleaning(trips: DataFrame) -> DataFrame:
    """Trips per cleaning outcome; the four counts add up to the input count."""
    return reconcile(trips, cleaning_rules(), "clean", "reason", "rows")


def reconcile_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per cleaning outcome; the counts add up to the input."""
    return reconcile_cleaning(load_trips(spark, data_dir))


def null_time_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips missing a pickup or drop-off time."""
    return rows_with_nulls(load_trips(spark, data_dir), TIME_COLUMNS).select("tripID", *TIME_COLUMNS)


def zero_passenger_split(trips: DataFrame) -> DataFrame:
    """Each trip with a known passenger count, labelled ``zero`` or ``nonzero``."""
    side = F.when(F.col("passenger_count") == 0, "zero").otherwise("nonzero")
    return trips.filter(F.col("passenger_count").isNotNull()).select("tripID", "passenger_count",
                                                                     side.alias("side"))


def zero_passenger_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a known passenger count labelled zero or nonzero."""
    return zero_passenger_split(load_trips(spark, data_dir))


def fare_outlier_repair(trips: DataFrame, upper: float = 100) -> DataFrame:
    """Fares above ``upper`` replaced by the mean of all fares up to ``upper``, original kept."""
    mean = conditional_mean(trips, "fare_amount", None, upper)
    repaired = F.when(F.col("fare_amount") > F.lit(upper), mean).otherwise(F.col("fare_amount"))
    return trips.select("tripID", "fare_amount", repaired.alias("repaired_fare"))


def fare_outlier_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares above 100 replaced by the mean of fares up to 100, original kept."""
    return fare_outlier_repair(load_trips(spark, data_dir))


def total_recompute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's stored total beside the total recomputed from its parts."""
    trips = load_trips(spark, data_dir)
    out = recompute_total(trips, FARE_PARTS, "recomputed_total")
    return out.select("tripID", "total_amount", "recomputed_total")


# Calendar parts, bands and speed ------------------------------------------------------------------------


def trip_date_parts(trips: DataFrame) -> DataFrame:
    """Calendar and clock parts of each trip's pickup time (Sunday = 1, ISO week)."""
    parts = date_parts("tpep_pickup_datetime", "pickup_")
    names = ["pickup_hour", "pickup_minute", "pickup_day_of_week", "pickup_day_of_month", "pickup_week",
             "pickup_month", "pickup_year", "pickup_quarter"]
    return trips.select("tripID", *[parts[n].alias(n) for n in names])


def trip_date_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and clock parts of each trip's pickup time."""
    return trip_date_parts(load_trips(spark, data_dir))


def trips_by_hour_bucket(trips: DataFrame, width: int = 4, labels: list[str] | None = None) -> DataFrame:
    """Trips per band of the pickup hour; a NULL time is its own group."""
    band = hour_bucket("tpep_pickup_datetime", width, labels).alias("hour_bucket")
    return trips.groupBy(band).agg(F.count(F.lit(1)).alias("trips"))


def trips_by_hour_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per four-hour band of the pickup time."""
    return trips_by_hour_bucket(load_trips(spark, data_dir))


def trip_speed(trips: DataFrame) -> DataFrame:
    """Whole seconds from pickup to drop-off and miles per hour; zero duration gives NULL speed."""
    secs = duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return trips.select("tripID", secs.alias("duration_seconds"), "trip_distance").select(
        "tripID", "duration_seconds", speed("trip_distance", "duration_seconds").alias("speed_mph"))


def trip_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration in seconds and mean speed in miles per hour of each trip."""
    return trip_speed(load_trips(spark, data_dir))


# Aggregates -----------------------------------------------------------------------------------------------


def trips_for_location(trips: DataFrame, location: int = 132, vendor: int = 2) -> DataFrame:
    """Trips picked up in one zone, and trips of one vendor (vendor text read as an integer)."""
    return trips.agg(
        F.lit(location).cast("bigint").alias("location"),
        F.count(F.when(F.col("PULocationID") == F.lit(location), 1)).alias("location_trips"),
        F.lit(vendor).cast("int").alias("vendor"),
        F.count(F.when(F.col("VendorID").try_cast("int") == F.lit(vendor), 1)).alias("vendor_trips"))


def trips_for_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips picked up in zone 132 and trips of vendor 2."""
    return trips_for_location(load_trips(spark, data_dir))


def trips_per_payment_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment type, most frequent first."""
    return frequency(load_trips(spark, data_dir), ["payment_type"], "trips")


def fare_summary(trips: DataFrame) -> DataFrame:
    """Minimum, maximum, mean, rounded mean and sum of the trip totals."""
    return summarize(trips, "total_amount", "total")


def fare_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, mean, rounded mean and sum of trip totals."""
    return fare_summary(load_trips(spark, data_dir))


def distance_by_payment(trips: DataFrame, above: float = 2) -> DataFrame:
    """Distance of trips longer than ``above`` miles per payment type and flag."""
    return (trips.filter(F.col("trip_distance") > F.lit(above))
            .groupBy("payment_type", "store_and_fwd_flag")
            .agg(F.sum("trip_distance").alias("total_distance")))


def distance_by_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of trips over two miles per payment type and store-and-forward flag."""
    return distance_by_payment(load_trips(spark, data_dir))


def revenue_by_location(fares: DataFrame, trips: DataFrame, strategy: str = "auto",
                        name: str = "sum_of_fares", descending: bool = True) -> DataFrame:
    """Fares joined to distinct (trip, pickup zone) pairs on the trip id, summed per zone.

    The trip half is hash-partitioned on the trip id before ``distinct``, so
    the distinct and the join share one shuffle. ``strategy="broadcast"``
    copies the fare half to every executor only if it is proven small.
    """
    pairs = trips.select("tripID", "PULocationID").repartition("tripID").distinct()
    joined = join(pairs, fares.select("tripID", "total_amount"), "tripID", "inner", strategy)
    sums = joined.groupBy("PULocationID").agg(F.sum("total_amount").alias(name))
    return sums.orderBy(F.col(name).desc() if descending else F.col(name).asc())


def revenue_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares joined to trips on the trip id and summed per pickup zone, highest first."""
    trips = load_trips(spark, data_dir)
    return revenue_by_location(trips.select("tripID", "total_amount"), trips.select("tripID", "PULocationID"))


def revenue_by_location_broadcast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same revenue report with the fare half copied to every executor when it is proven small.

    Above the row bound the join falls back to shuffling both halves, with the same result.
    """
    trips = load_trips(spark, data_dir)
    return revenue_by_location(trips.select("tripID", "total_amount"), trips.select("tripID", "PULocationID"),
                               strategy="broadcast")


def top_absolute_fares(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` trips with the largest absolute total, ties to the smaller trip id."""
    fares = trips.select("tripID", *FARE_PARTS, absolute("total_amount").alias("total_fare"))
    return top_k(fares, F.col("total_fare"), k, [F.col("tripID").asc()])


def top_absolute_fares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty trips with the largest absolute total."""
    return top_absolute_fares(load_trips(spark, data_dir))


def fare_buckets(trips: DataFrame, width: int = 100, minimum: float = 1) -> DataFrame:
    """Absolute totals of at least ``minimum`` with their ``width`` bucket, halves up."""
    fares = trips.select("tripID", absolute("total_amount").alias("total_fare"))
    return fares.filter(F.col("total_fare") >= F.lit(minimum)).withColumn(
        "fare100", round_bucket("total_fare", width))


def fare_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute totals of at least 1 with their hundreds bucket."""
    return fare_buckets(load_trips(spark, data_dir))


def top_pickup_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pickup zones with the largest summed totals."""
    return top_groups(load_trips(spark, data_dir), "PULocationID", "total_amount", 10, "total")


def enrich_zones(trips: DataFrame, zones: DataFrame, pu: str = "PULocationID", do: str = "DOLocationID",
                 max_zone_rows: int = 100_000) -> DataFrame:
    """Pickup and drop-off borough, zone and service zone; trips without both zones drop out.

    A zone matches an id when its LocationID text is the id written in
    decimal. The zone list is broadcast when its size is proven small, so the
    skewed zone ids never drive a shuffle.
    """
    z = zones.select("LocationID", "Borough", "Zone", "service_zone")

    def side(prefix: str):
        return broadcast_if_small(z.select(
            F.col("LocationID").alias(f"_{prefix}_id"), F.col("Borough").alias(f"{prefix}Borough"),
            F.col("Zone").alias(f"{prefix}Zone"), F.col("service_zone").alias(f"{prefix}Service_Zone")),
            max_zone_rows)

    pu_side, do_side = side("PU"), side("DO")
    out = trips.join(pu_side, F.col(pu).cast("string") == F.col("_PU_id"), "inner")
    out = out.join(do_side, F.col(do).cast("string") == F.col("_DO_id"), "inner")
    return out.drop("_PU_id", "_DO_id")


def trip_zone_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with pickup and drop-off borough, zone and service zone."""
    trips = load_trips(spark, data_dir).select("tripID", "PULocationID", "DOLocationID")
    zones = read_table_file(spark, data_dir, "taxi_zones")
    return enrich_zones(trips, zones).select(
        "tripID", "PULocationID", "DOLocationID", "PUBorough", "PUZone", "PUService_Zone",
        "DOBorough", "DOZone", "DOService_Zone")


def representative_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first trip of each of the ten smallest rate codes."""
    trips = load_trips(spark, data_dir)
    return representatives(trips, "RatecodeID", "tripID", ["tripID", "trip_distance", "total_amount"], 10)


# Partition sizing and message bodies --------------------------------------------------------------------


def resize(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """``n`` partitions: an even round-robin shuffle, or a merge of neighbours without one."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def rows_per_partition(df: DataFrame) -> DataFrame:
    """Rows in each partition of a frame, by partition index."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def trip_repartition_job(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Rows per partition of the cleaned trips resized to ``n`` with and without a shuffle."""
    cleaned = clean_trips(load_trips(spark, data_dir))
    shuffled = rows_per_partition(resize(cleaned, n, True)).withColumn("method", F.lit("repartition"))
    merged = rows_per_partition(resize(cleaned, n, False)).withColumn("method", F.lit("coalesce"))
    return shuffled.unionByName(merged).select("method", "partition", "rows")


def trip_messages_from_rows(trips: DataFrame) -> DataFrame:
    """Each trip as JSON text; NULL fields are left out, timestamps are ISO 8601 UTC."""
    return trips.select("tripID", to_messages(trips.select(*TRIP_COLUMNS), "body"))


def trip_rows_to_json_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Encode trips as JSON bodies and write them as text files a file stream can read."""
    bodies = trip_messages_from_rows(load_trips(spark, data_dir))
    path = out or new_work_dir(spark, "trip_bodies")
    write_path(bodies.select("body"), path, fmt="text")
    return bodies
