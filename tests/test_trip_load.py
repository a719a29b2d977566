"""The trip load counts every message once, whatever is delivered twice and wherever a run stops."""

import pytest
from pyspark.sql import functions as F

from lakeshore.sources.files import read_table_file
from lakeshore.sources.schemas import MESSAGES
from lakeshore.streaming import jobs, messages_sql, trip_load
from lakeshore.streaming.sources import read_file_stream
from tests.oracle import check_against_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_matches_sql(spark, data_root, scale):
    check_against_sql(jobs.trip_load_job(spark, f"{data_root}/{scale}"), messages_sql.STREAM_TRIP_LOAD_SQL,
                      f"{data_root}/{scale}", rel=1e-9)


def test_stop_between_writes_and_late_copies(spark, data_root, scratch, monkeypatch):
    log = read_table_file(spark, f"{data_root}/sf0.001", "trip_messages")
    expected = jobs.trip_load_job(spark, f"{data_root}/sf0.001")
    parts = log.withColumn("part", F.col("sequenceNumber") % 3)
    for part in (2, 0):
        parts.filter(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/log")

    def load():
        return trip_load.load_trips(read_file_stream(spark, f"{scratch}/log", MESSAGES, files_per_trigger=1), scratch)

    real = trip_load.enter
    monkeypatch.setattr(trip_load, "enter", lambda *args: 1 / 0)
    with pytest.raises(Exception):
        load()
    assert trip_load.loaded_trips(spark, f"{scratch}/load").count() == 0
    monkeypatch.setattr(trip_load, "enter", real)
    load()
    # The last part arrives with copies of everything sent before.
    log.coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    out = load()
    assert out.exceptAll(expected).count() == 0 and out.count() == expected.count()
    aside = trip_load.set_aside(spark, f"{scratch}/load")
    assert aside.count() == expected.filter("reason is not null").count() > 0
