"""Device events: add the calendar date and a stable device id, store by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import event_date, random_bucket
from lakeshore.session import work_root
from lakeshore.sinks import write_partitioned
from lakeshore.sources.files import read_table_file

EVENT_COLUMNS = ["event_id", "ts", "user_id", "event_type", "value", "props", "date", "deviceId"]


def with_date_and_device(events: DataFrame, devices: int = 100, seed: int = 5) -> DataFrame:
    """Each event with its calendar date and a device id in ``[0, devices)`` drawn from its id alone."""
    return events.withColumns({"date": event_date("ts"), "deviceId": random_bucket("event_id", devices, seed)})


def events_by_date_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write events partitioned by date and read them back.

    Without ``out``, the job's own folder in the work area is replaced on each
    run; a folder given by the caller must not exist yet.
    """
    path = out or f"{work_root(spark)}/events_by_date"
    events = with_date_and_device(read_table_file(spark, data_dir, "events"))
    write_partitioned(events, path, ["date"], mode="overwrite" if out is None else "errorifexists",
                      spread_by=["event_id"])
    back = spark.read.option("basePath", path).parquet(path)
    return back.select(*[F.col(c) for c in EVENT_COLUMNS])
