import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import events


def test_events_by_date(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    out = events.events_by_date_job(spark, data_dir, out=f"{scratch}/events")
    src = spark.read.parquet(f"{data_dir}/events.parquet")
    assert out.columns == events.EVENT_COLUMNS
    assert dict(out.dtypes)["ts"] == "timestamp_ntz" and dict(out.dtypes)["date"] == "date"
    assert out.count() == src.count()
    assert out.filter(F.col("date") != F.to_date("ts")).count() == 0
    n = out.count()
    top = out.groupBy("deviceId").count().agg(F.max("count"), F.min("deviceId"), F.max("deviceId")).first()
    assert top[1] >= 0 and top[2] <= 99
    if n >= 10000:
        assert top[0] <= 0.02 * n
    again = events.with_date_and_device(src).select("event_id", "deviceId")
    assert out.select("event_id", "deviceId").exceptAll(again).count() == 0
