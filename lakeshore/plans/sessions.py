"""User sessions from device events that arrive as JSON files with epoch-second times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import event_date
from lakeshore.results import write_new
from lakeshore.session import work_root
from lakeshore.sinks import write_partitioned
from lakeshore.sources.files import read_json

LANDING_SCHEMA = "event_id long, user_id long, event_type string, value double, props string, time long"


def sessions(events: DataFrame, gap: int = 1800) -> DataFrame:
    """Sessions of each user: events at most ``gap`` seconds apart. ``time`` is in epoch seconds.

    Two events in the same slot of ``gap`` seconds are always in one session, so events are first
    summed up per user and slot. A user with very many events thus costs no more
    than one row for each slot when sessions are put together. Events without a time or user are in none.
    """
    slots = (events.filter("time is not null and user_id is not null")
             .groupBy("user_id", F.floor(F.col("time") / gap).alias("slot"))
             .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("events")))
    order = Window.partitionBy("user_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    joined = slots.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(order))
    return joined.groupBy("user_id", "number").agg(
        F.timestamp_seconds(F.min("first")).alias("session_start"), F.timestamp_seconds(F.max("last")).alias("session_end"),
        F.sum("events").alias("events")).select(
        "user_id", "session_start", "session_end", event_date("session_start").alias("date"), "events")


def load_sessions(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    """Load event files and write the sessions in them by date; readers see the new sessions once all are written."""
    found = sessions(read_json(spark, landing, LANDING_SCHEMA))
    path = write_new(spark, out or f"{work_root(spark)}/event_sessions",
                     lambda folder: write_partitioned(found, folder, ["date"], spread_by=["user_id"]))
    columns = ["user_id", "session_start", "session_end", "date", "events"]
    return spark.read.schema(found.schema).parquet(path).select(*columns)
