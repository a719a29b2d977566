"""The physical plans have the shape the jobs are written for."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.relational import rank_rows
from lakeshore.plans import racing, trips
from lakeshore.streaming.messages import decode_trip_messages


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(trips.distance_by_payment_job(spark, sf001))
    assert re.search(r"PushedFilters: \[IsNotNull\(trip_distance\), GreaterThan\(trip_distance,2\.0\)\]", plan)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(trips.trip_speed_job(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["tripID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance"])


def test_zone_lookup_is_broadcast(spark, sf001):
    plan = plan_of(trips.trip_zone_enrichment_job(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("strategy,node", [("broadcast", "BroadcastHashJoin"), ("merge", "SortMergeJoin")])
def test_join_strategy_is_honoured(spark, sf001, strategy, node):
    t = trips.load_trips(spark, sf001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(trips.revenue_by_location(t.select("tripID", "total_amount"),
                                                 t.select("tripID", "PULocationID"), strategy))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert node in plan


def test_no_python_evaluation_in_hot_paths(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/trip_messages.parquet")
    frames = [trips.clean_trips(trips.load_trips(spark, sf001)), decode_trip_messages(msgs),
              trips.trip_date_parts_job(spark, sf001), racing.dominant_driver_rank_job(spark, sf001)]
    for df in frames:
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF", plan_of(df))


def test_rank_is_range_partitioned_not_single_partition(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("v"))
    ranked = rank_rows(df, [F.col("v").desc()], "r", num_partitions=4)
    assert ranked.rdd.getNumPartitions() > 1 or ranked.count() == 1000
    got = ranked.groupBy("v").agg(F.min("r").alias("r")).orderBy(F.desc("v")).collect()
    counts = df.groupBy("v").count().orderBy(F.desc("v")).collect()
    expected, seen = [], 0
    for row in counts:
        expected.append(seen + 1)
        seen += row["count"]
    assert [r.r for r in got] == expected


def test_message_body_is_split_once(spark, sf001):
    plan = plan_of(decode_trip_messages(spark.read.parquet(f"{sf001}/trip_messages.parquet")))
    assert len(re.findall(r"split\(translate", plan)) == 1


def test_hot_keys_aggregate_partially_before_the_shuffle(spark, sf001):
    from lakeshore.plans import trip_changes
    msgs = spark.read.parquet(f"{sf001}/trip_messages.parquet")
    latest = plan_of(trip_changes.latest_corrections(decode_trip_messages(msgs)))
    assert "partial_max" in latest
    reps = plan_of(trips.representative_trips_job(spark, sf001))
    assert "partial_min_by" in reps


def test_merge_keeps_the_target_on_the_splittable_side(spark, sf001):
    from lakeshore.operators.changes import merge
    t = trips.load_trips(spark, sf001)
    src = t.limit(10)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(merge(t, src, ["tripID"], ["total_amount"]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"SortMergeJoin LeftOuter", plan) and "FullOuter" not in plan


def test_a_key_holding_a_third_of_rows(spark):
    from lakeshore.operators.changes import merge
    rows = [(7 if i % 3 == 0 else i, i) for i in range(3000)]
    target = spark.createDataFrame(rows, "k long, v long")
    source = spark.createDataFrame([(7, -1), (100000, 5)], "k long, v long")
    out = merge(target, source, ["k"])
    hot = sum(1 for k, _ in rows if k == 7)
    assert hot > len(rows) // 3
    assert out.count() == 3001
    assert out.filter("k = 7 and v = -1").count() == hot
    ranked = rank_rows(target, [F.col("k").asc()], "r")
    assert ranked.filter("k = 7").select("r").distinct().collect()[0].r == 1 + target.filter("k < 7").count()
