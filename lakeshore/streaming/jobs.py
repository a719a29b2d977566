"""Stream jobs over the trip message log and the trip table.

Each job reads its source as a file stream, runs until it has caught up, and
leaves a checkpoint beside its output in the shared checkpoint folder. The
folder belongs to the job and its source, so a later run, also of another
application, continues without repeats or gaps. ``files_per_batch`` bounds a
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.catalog import create_zone
from lakeshore.plans.trips import enrich_zones
from lakeshore.session import job_dir, source_state, table_path, zone_location
from lakeshore.sources.files import read_table_file
from lakeshore.sources.schemas import MESSAGES, TRIPS
from lakeshore.streaming import aggregates as A
from lakeshore.streaming.messages import decode_trip_messages
from lakeshore.streaming.sinks import (current_from_updates, run_append, run_append_table, run_complete, run_update,
                                       switch_table)
from lakeshore.streaming.sources import read_file_stream
from lakeshore.streaming.trip_load import load_trips

LIVE = "live"
FILES_PER_BATCH = 1000
MESSAGE_LOG = "trip_messages.parquet*"
TRIP_TABLE = "trips.parquet*"


def message_stream(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH,
                   glob: str | None = MESSAGE_LOG) -> DataFrame:
    """The message log in ``data_dir`` as a stream of decoded trips."""
    raw = read_file_stream(spark, data_dir, MESSAGES, "parquet", files_per_batch, glob)
    return decode_trip_messages(raw)


def message_job_dir(spark: SparkSession, name: str, data_dir: str, uses: str = "") -> str:
    """The lasting folder of one stream job over the message log in ``data_dir`` and whatever else it ``uses``."""
    return job_dir(spark, f"stream_{name}", f"{data_dir}/{MESSAGE_LOG}", uses=uses)


def decode_messages_job(spark: SparkSession, data_dir: str, glob: str | None = MESSAGE_LOG,
                        work: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Decoded messages appended exactly once to a Parquet folder."""
    work = work or job_dir(spark, "stream_decoded", f"{data_dir}/{glob}" if glob else data_dir)
    run_append(message_stream(spark, data_dir, files_per_batch, glob), f"{work}/data", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/data")


def live_result(spark: SparkSession, stream: DataFrame, name: str, work: str) -> DataFrame:
    """Run a complete-mode aggregate into the live table ``live.<name>`` and return the table."""
    create_zone(spark, LIVE, zone_location(spark, LIVE))
    table = f"{LIVE}.{name}"
    run_complete(stream, f"{work}/epochs", f"{work}/checkpoint", table)
    # The stream's own session moved the table; drop this session's cached view of it.
    spark.catalog.refreshTable(table)
    return spark.table(table)


def updated_result(spark: SparkSession, stream: DataFrame, keys: list[str], work: str) -> DataFrame:
    """Run an update-mode aggregate into a changelog folder and return the current result."""
    run_update(stream, f"{work}/changes", f"{work}/checkpoint")
    return current_from_updates(spark, f"{work}/changes", keys)


def passengers_by_location_job(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running passengers per pickup zone, busiest first."""
    stream = A.passengers_by_location(message_stream(spark, data_dir, files_per_batch))
    work = message_job_dir(spark, "passengers_by_location", data_dir)
    out = live_result(spark, stream, "passengers_by_location", work)
    return out.orderBy(F.col("passenger_count").desc_nulls_last())


def vendor_average_job(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running mean total per vendor, highest first."""
    stream = A.vendor_average(message_stream(spark, data_dir, files_per_batch))
    out = live_result(spark, stream, "vendor_average", message_job_dir(spark, "vendor_average", data_dir))
    return out.orderBy(F.col("avg_amount").desc_nulls_last())


def vendor_daily_job(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Passengers, distance and total per vendor and pickup day, by date."""
    stream = A.vendor_daily(message_stream(spark, data_dir, files_per_batch))
    out = live_result(spark, stream, "vendor_daily", message_job_dir(spark, "vendor_daily", data_dir))
    return out.orderBy(F.col("date").asc_nulls_first())


def windowed_passengers_job(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Passengers per pickup zone in tumbling ten-second windows, newest window and busiest zone first."""
    stream = A.windowed_passengers(message_stream(spark, data_dir, files_per_batch))
    out = live_result(spark, stream, "windowed_passengers", message_job_dir(spark, "windowed_passengers", data_dir))
    return out.orderBy(F.col("start").desc(), F.col("passenger_count").desc_nulls_last())


def live_passengers_job(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Queryable table of running passengers per pickup zone, replaced after every micro-batch."""
    stream = A.passengers_by_location(message_stream(spark, data_dir, files_per_batch))
    return live_result(spark, stream, "zone_passengers", message_job_dir(spark, "zone_passengers", data_dir))


def payment_totals_job(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running totals and payment counts per payment type over the message stream."""
    stream = A.payment_totals(message_stream(spark, data_dir, files_per_batch))
    work = message_job_dir(spark, "payment_totals", data_dir)
    return updated_result(spark, stream, ["payment_type"], work).select(
        "payment_type", "total_amount", "payments")


def route_traffic_job(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Trips and passengers per route and pickup day over the message stream."""
    stream = A.route_traffic(message_stream(spark, data_dir, files_per_batch))
    keys = ["PULocationID", "DOLocationID", "date"]
    return updated_result(spark, stream, keys, message_job_dir(spark, "route_traffic", data_dir)).select(
        *keys, "trips", "passenger_count", "passengers")


def zone_lookup_job(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Decoded trips enriched with both zones (a stream-static join), appended exactly once."""
    zones = read_table_file(spark, data_dir, "taxi_zones")
    enriched = enrich_zones(message_stream(spark, data_dir, files_per_batch), zones).select(
        "sequenceNumber", "PULocationID", "DOLocationID", "PUBorough", "PUZone", "PUService_Zone",
        "DOBorough", "DOZone", "DOService_Zone", "passenger_count", "total_amount")
    work = message_job_dir(spark, "zone_lookup", data_dir, source_state(spark, table_path(data_dir, "taxi_zones")))
    run_append(enriched, f"{work}/data", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/data")


def trip_load_job(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Every message of the log once: loaded into the trip table, or set aside with the reason."""
    messages = read_file_stream(spark, data_dir, MESSAGES, "parquet", files_per_batch, MESSAGE_LOG)
    return load_trips(messages, message_job_dir(spark, "trip_load", data_dir))


def replicate(spark: SparkSession, source_dir: str, table: str, path: str, checkpoint: str,
              glob: str | None = None, files_per_trigger: int = 1) -> DataFrame:
    """Copy a growing (append-only) trip folder into a table, exactly once across restarts.

    A table of that name that lies elsewhere is moved to ``path``; its old files stay.
    """
    if spark.catalog.tableExists(table):
        switch_table(spark, table, path)
    stream = read_file_stream(spark, source_dir, TRIPS, "parquet", files_per_trigger, glob)
    run_append_table(stream, table, path, checkpoint)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def table_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the trip table as a stream, one file per micro-batch; a later run copies only new files."""
    create_zone(spark, "replica", zone_location(spark, "replica"))
    work = job_dir(spark, "stream_trips_copy", f"{data_dir}/{TRIP_TABLE}")
    out = replicate(spark, data_dir, "replica.trips_copy", f"{work}/data", f"{work}/checkpoint",
                    glob=TRIP_TABLE)
    return out.select("tripID", "VendorID", "tpep_pickup_datetime", "PULocationID", "total_amount")
