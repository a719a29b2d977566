"""Versions of the trip table: inserts, corrections merged from messages, updates,
deletes, compaction, clustering and change audits.

Every job reads one version and writes the next to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.changes import change_summary, delete, insert_rows, merge, update
from lakeshore.operators.layout import GIB, cluster, compact, file_stats
from lakeshore.session import new_work_dir
from lakeshore.sinks import write_path
from lakeshore.sinks.writers import write_partitioned
from lakeshore.sources.files import read_table_file
from lakeshore.sources.schemas import TRIP_COLUMNS
from lakeshore.streaming.messages import decode_trip_messages, trips_from_messages

MATCH_KEYS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance"]
CORRECTED_COLUMNS = ["passenger_count", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
                     "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                     "improvement_surcharge", "total_amount"]


def _write_version(spark: SparkSession, df: DataFrame, name: str, out: str | None) -> DataFrame:
    path = out or new_work_dir(spark, name)
    write_path(df, path, mode="errorifexists")
    return spark.read.parquet(path)


def insert_trip_rows(spark: SparkSession, trips: DataFrame, rows: list[tuple], columns: list[str],
                     out: str | None = None) -> DataFrame:
    """New version of the trip table with literal rows appended (given by position as text)."""
    return _write_version(spark, insert_rows(trips, rows, columns), "trips_inserted", out)


def latest_corrections(decoded: DataFrame, keys: list[str] = MATCH_KEYS) -> DataFrame:
    """One source row per match key: the latest delivery (enqueued time, then sequence number).

    Rows with a NULL key part never match, so each is kept as it is: a per-row
    tag makes it a group of its own in the same aggregation (no filter runs
    before it, which would re-parse the message body once per key column).
    The latest row is the maximum of a struct led by (enqueued time, sequence
    number); ties beyond those are repeated deliveries of one message. The
    maximum aggregates partially on each executor, so a key delivered very
    many times is cheap.
    """
    typed = trips_from_messages(decoded)
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    order = ["enqueuedTime", "sequenceNumber"]
    rest = [c for c in typed.columns if c not in order]
    tagged = typed.withColumn("_single", F.when(~complete, F.monotonically_increasing_id()))
    return (tagged.groupBy(*keys, "_single")
            .agg(F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in typed.columns]))


def merge_trip_corrections(trips: DataFrame, messages: DataFrame) -> DataFrame:
    """Trips with re-sent corrections merged in: matched trips take the message values,
    unmatched messages are inserted with no trip id."""
    source = latest_corrections(decode_trip_messages(messages))
    return merge(trips, source.select(*MATCH_KEYS, *CORRECTED_COLUMNS), MATCH_KEYS, CORRECTED_COLUMNS)


def merge_corrections_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """New version of the trip table with re-sent trips from the message log merged in."""
    trips = read_table_file(spark, data_dir, "trips")
    messages = read_table_file(spark, data_dir, "trip_messages")
    return _write_version(spark, merge_trip_corrections(trips, messages), "trips_merged", out)


def flag_forwarded(trips: DataFrame) -> DataFrame:
    """Set the store-and-forward flag to Y wherever it is N."""
    return update(trips, {"store_and_fwd_flag": F.lit("Y")}, F.col("store_and_fwd_flag") == F.lit("N"))


def drop_single_passenger(trips: DataFrame) -> DataFrame:
    """Delete trips with exactly one passenger; unknown counts are kept."""
    return delete(trips, F.col("passenger_count") == 1)


def update_where_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """New version of the trip table with every N store-and-forward flag set to Y."""
    trips = read_table_file(spark, data_dir, "trips")
    version = _write_version(spark, flag_forwarded(trips), "trips_updated", out)
    return version.select("tripID", "store_and_fwd_flag", "passenger_count", "total_amount")


def delete_where_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """New version of the trip table without single-passenger trips."""
    trips = read_table_file(spark, data_dir, "trips")
    version = _write_version(spark, drop_single_passenger(trips), "trips_deleted", out)
    return version.select("tripID", "passenger_count", "store_and_fwd_flag", "total_amount")


def compact_trips(spark: SparkSession, src: str, dest: str | None = None, target_bytes: int = GIB) -> DataFrame:
    """Rewrite a trip folder of many small files as few large ones; rows unchanged."""
    dest = dest or new_work_dir(spark, "trips_compacted")
    compact(spark, src, dest, target_bytes)
    return spark.read.parquet(dest).select("tripID", "VendorID", "tpep_pickup_datetime", "PULocationID",
                                           "payment_type", "total_amount")


def zorder_trips(spark: SparkSession, trips: DataFrame, dest: str | None = None,
                 partition_by: list[str] = ("PULocationID",), cluster_by: list[str] = ("payment_type",),
                 rows_per_file: int = 1_000_000) -> DataFrame:
    """Store trips partitioned by pickup zone and clustered by payment type inside each zone."""
    dest = dest or new_work_dir(spark, "trips_zorder")
    cluster(trips, list(cluster_by), dest, list(partition_by), rows_per_file)
    # Read back with the table's own schema, so partition columns keep their types.
    return spark.read.schema(trips.schema).parquet(dest)


def zorder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips stored by pickup zone and clustered by payment type, read back."""
    out = zorder_trips(spark, read_table_file(spark, data_dir, "trips"))
    return out.select("tripID", "PULocationID", "payment_type", "total_amount")


def file_stats_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Files, bytes and rows per pickup zone of the trip table stored by pickup zone."""
    path = out or new_work_dir(spark, "trips_by_zone")
    trips = read_table_file(spark, data_dir, "trips")
    write_partitioned(trips, path, ["PULocationID"], mode="errorifexists", spread_by=["tripID"])
    stats = file_stats(spark, path, "PULocationID")
    # Partition values are read back from folder names; give the column the table's own type again.
    zone_type = dict(trips.dtypes)["PULocationID"]
    return stats.select(F.col("PULocationID").cast(zone_type).alias("PULocationID"), "files", "bytes", "rows")


def audit_changes(before: DataFrame, after: DataFrame, keys: list[str] = ("tripID",)) -> DataFrame:
    """Rows inserted, updated, deleted and unchanged between two versions of the trip table."""
    return change_summary(before.select(*TRIP_COLUMNS), after.select(*TRIP_COLUMNS), list(keys))
