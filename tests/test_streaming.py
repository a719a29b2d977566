import pytest
from pyspark.sql import functions as F

from lakeshore.session import job_dir
from lakeshore.streaming import aggregates as A
from lakeshore.streaming import jobs, messages_sql
from lakeshore.streaming.messages import decode_trip_messages
from lakeshore.streaming.sinks import latest_complete, run_complete
from tests.oracle import assert_same_rows, check_against_sql, spark_frame

CASES = [
    (jobs.decode_messages_job, messages_sql.DECODED_MESSAGES_SQL),
    (jobs.passengers_by_location_job, messages_sql.STREAM_PASSENGERS_BY_LOCATION_SQL),
    (jobs.vendor_average_job, messages_sql.STREAM_VENDOR_AVG_TOTAL_SQL),
    (jobs.payment_totals_job, messages_sql.STREAM_PAYMENT_TOTALS_SQL),
    (jobs.vendor_daily_job, messages_sql.STREAM_VENDOR_DAILY_SQL),
    (jobs.route_traffic_job, messages_sql.STREAM_ROUTE_TRAFFIC_SQL),
    (jobs.windowed_passengers_job, messages_sql.STREAM_WINDOWED_PASSENGERS_SQL),
    (jobs.zone_lookup_job, messages_sql.STREAM_ZONE_LOOKUP_SQL),
    (jobs.live_passengers_job, messages_sql.STREAM_LIVE_TABLE_SQL),
    (jobs.table_copy_job, messages_sql.STREAM_TABLE_COPY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_jobs_match_sql(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    check_against_sql(job(spark, data_dir), sql, data_dir, rel=1e-9)


def _stage_parts(spark, src, dest, parts, order_col):
    """Split a table into ordered part files, as a hub's capture would deliver them."""
    spark.read.parquet(src).repartitionByRange(parts, order_col).write.parquet(dest)


def test_multi_batch_and_restart(spark, sf001, scratch):
    staged = f"{scratch}/messages"
    _stage_parts(spark, f"{sf001}/trip_messages.parquet", staged, 3, "sequenceNumber")
    work = f"{scratch}/run"
    first = jobs.decode_messages_job(spark, staged, glob=None, work=work)
    total = spark.read.parquet(staged).count()
    assert first.count() == total
    # A later delivery arrives; the restarted query adds only the new rows.
    spark.read.parquet(f"{sf001}/trip_messages.parquet").limit(100).write.mode("append").parquet(staged)
    second = jobs.decode_messages_job(spark, staged, glob=None, work=work)
    assert second.count() == total + 100
    batch = decode_trip_messages(spark.read.parquet(staged))
    assert second.exceptAll(batch).count() == 0 and batch.exceptAll(second).count() == 0


def test_complete_mode_equals_batch_over_batches(spark, sf001, scratch):
    staged = f"{scratch}/messages"
    _stage_parts(spark, f"{sf001}/trip_messages.parquet", staged, 3, "sequenceNumber")
    stream = A.vendor_daily(jobs.message_stream(spark, staged, 1, None))
    root = run_complete(stream, f"{scratch}/epochs", f"{scratch}/ckpt")
    assert spark.read.parquet(root).select("epoch").distinct().count() >= 3
    got = latest_complete(spark, root)
    expected = A.vendor_daily(decode_trip_messages(spark.read.parquet(staged)))
    assert_same_rows(spark_frame(got), spark_frame(expected.select(*got.columns)), rel=1e-9)


def test_replicate_restart_exactly_once(spark, sf001, scratch):
    src = f"{scratch}/trips"
    _stage_parts(spark, f"{sf001}/trips.parquet", src, 2, "tripID")
    args = ("repl_copy", f"{scratch}/copy", f"{scratch}/ckpt")
    spark.sql("DROP TABLE IF EXISTS repl_copy")
    assert jobs.replicate(spark, src, *args).count() == spark.read.parquet(src).count()
    spark.read.parquet(f"{sf001}/trips.parquet").limit(50).write.mode("append").parquet(src)
    again = jobs.replicate(spark, src, *args)
    source = spark.read.parquet(src)
    assert again.count() == source.count()
    assert again.exceptAll(source).count() == 0


def test_windows_are_epoch_aligned_and_half_open(spark):
    rows = [("1", "2019-01-01 00:00:09", 1), ("1", "2019-01-01 00:00:10", 2), ("1", None, 5)]
    df = spark.createDataFrame(rows, "PULocationID string, t string, passenger_count int").select(
        "PULocationID", F.to_timestamp("t").alias("tpep_pickup_datetime"), "passenger_count")
    got = sorted((r.start.second, r.end.second, r.passenger_count) for r in A.windowed_passengers(df).collect())
    assert got == [(0, 10, 1), (10, 20, 2)]


def test_update_and_complete_modes_continue_after_restart(spark, sf001, scratch):
    from lakeshore.streaming.sinks import current_from_updates, run_update
    staged = f"{scratch}/messages"
    msgs = spark.read.parquet(f"{sf001}/trip_messages.parquet")
    msgs.repartitionByRange(2, "sequenceNumber").write.parquet(staged)

    def runs():
        stream = jobs.message_stream(spark, staged, 1, None)
        run_update(A.payment_totals(stream), f"{scratch}/changes", f"{scratch}/ckpt_update")
        live = jobs.live_result(spark, A.passengers_by_location(jobs.message_stream(spark, staged, 1, None)),
                                "restart_check", work=f"{scratch}/live")
        return current_from_updates(spark, f"{scratch}/changes", ["payment_type"]), live

    runs()
    # A later delivery (a repeat of some messages) arrives; both queries continue from their checkpoints.
    msgs.limit(300).write.mode("append").parquet(staged)
    updated, live = runs()
    everything = decode_trip_messages(spark.read.parquet(staged))
    expected_pay = A.payment_totals(everything)
    expected_live = A.passengers_by_location(everything)
    assert_same_rows(spark_frame(updated.select(*expected_pay.columns)), spark_frame(expected_pay), rel=1e-9)
    assert_same_rows(spark_frame(live), spark_frame(expected_live.select(*live.columns)), rel=1e-9)


def test_sliding_windows_count_a_row_in_each_window(spark):
    rows = [("1", "2019-01-01 00:00:12", 3)]
    df = spark.createDataFrame(rows, "PULocationID string, t string, passenger_count int").select(
        "PULocationID", F.to_timestamp("t").alias("tpep_pickup_datetime"), "passenger_count")
    got = sorted((r.start.second, r.end.second) for r in A.windowed_passengers(df, "10 seconds", "5 seconds")
                 .collect())
    assert got == [(5, 15), (10, 20)]


def test_windows_with_a_watermark_equal_batch_when_nothing_is_late(spark, sf001, scratch):
    from lakeshore.streaming.sinks import current_from_updates, run_update
    staged = f"{scratch}/messages"
    spark.read.parquet(f"{sf001}/trip_messages.parquet").repartitionByRange(3, "sequenceNumber").write.parquet(staged)
    stream = A.windowed_passengers(jobs.message_stream(spark, staged, 1, None), watermark="1000 days")
    run_update(stream, f"{scratch}/changes", f"{scratch}/ckpt")
    got = current_from_updates(spark, f"{scratch}/changes", ["PULocationID", "start"])
    expected = A.windowed_passengers(decode_trip_messages(spark.read.parquet(staged)))
    assert_same_rows(spark_frame(got.select(*expected.columns)), spark_frame(expected), rel=1e-9)


def test_decoder_reads_any_payload_column(spark):
    # A made-up record shaped like a Kafka message (payload in `value`).
    df = spark.createDataFrame([(5, b"[2,2019-01-01 00:00:01,2019-01-01 00:10:00,1,1.5,1,N,186,7,1,9,0,0,0,0,0,9]")],
                               "offset long, value binary")
    row = decode_trip_messages(df, carry=["offset"], body="value").first()
    assert row.offset == 5 and row.PULocationID == "186" and row.total_amount == 9.0


def test_registered_streams_read_only_new_files(spark, sf001, sf0001, scratch):
    # The message log as a folder of part files inside the data folder.
    log = f"{scratch}/trip_messages.parquet"
    msgs = spark.read.parquet(f"{sf001}/trip_messages.parquet")
    msgs.repartition(2).write.parquet(log)
    spark.read.parquet(f"{sf001}/taxi_zones.parquet").write.parquet(f"{scratch}/taxi_zones.parquet")
    runs = {
        jobs.live_passengers_job: lambda m: A.passengers_by_location(m),
        jobs.vendor_daily_job: lambda m: A.vendor_daily(m),
        jobs.payment_totals_job: lambda m: A.payment_totals(m),
        jobs.decode_messages_job: lambda m: m,
    }
    for job in runs:
        job(spark, scratch)
    msgs.limit(200).write.mode("append").parquet(log)
    for job, batch in runs.items():
        # Another source's result in the same live table must not show up in this one's.
        job(spark, sf0001)
        for _ in range(2):
            got = job(spark, scratch)
            expected = batch(decode_trip_messages(spark.read.parquet(log))).select(*got.columns)
            assert_same_rows(spark_frame(got), spark_frame(expected), rel=1e-9)
    offsets = spark.read.text(f"{job_dir(spark, 'stream_decoded', log + '*')}/checkpoint/sources/0/*")
    assert offsets.filter("value like '%part-%'").count() == 3


def test_a_replaced_log_is_read_anew(spark, sf001, scratch):
    msgs = spark.read.parquet(f"{sf001}/trip_messages.parquet")
    for rows in (300, 200):
        msgs.limit(rows).write.mode("overwrite").parquet(f"{scratch}/trip_messages.parquet")
        assert jobs.decode_messages_job(spark, scratch).count() == rows


def test_table_copy_continues_after_a_restart(spark, sf001, sf0001, scratch):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    trips.repartition(2).write.parquet(f"{scratch}/trips.parquet")
    assert jobs.table_copy_job(spark, scratch).count() == trips.count()
    # A new session's catalog may not know the replica any more.
    spark.sql("DROP TABLE replica.trips_copy")
    trips.limit(50).write.mode("append").parquet(f"{scratch}/trips.parquet")
    assert jobs.table_copy_job(spark, scratch).count() == trips.count() + 50
    assert jobs.table_copy_job(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/trips.parquet").count()
    assert jobs.table_copy_job(spark, scratch).count() == trips.count() + 50


def test_zone_lookup_follows_a_new_zone_list(spark, data_root, scratch):
    for name in ("trip_messages", "taxi_zones"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before = jobs.zone_lookup_job(spark, scratch).count()
    zones = spark.read.parquet(f"{data_root}/sf0.001/taxi_zones.parquet").withColumn("Borough", F.lit("Renamed"))
    zones.write.mode("overwrite").parquet(f"{scratch}/taxi_zones.parquet")
    after = jobs.zone_lookup_job(spark, scratch)
    assert after.count() == before and after.select("PUBorough").distinct().collect() == [("Renamed",)]
