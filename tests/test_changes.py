import pytest
from pyspark.sql import functions as F

from lakeshore.operators.changes import change_summary, delete, insert_rows, merge, update, upsert
from lakeshore.plans import changes_sql, retail, trip_changes
from lakeshore.streaming import messages_sql
from lakeshore.streaming.messages import decode_trip_messages
from tests.oracle import check_against_sql

CASES = [
    (trip_changes.update_where_job, changes_sql.TRIPS_UPDATE_WHERE_SQL),
    (trip_changes.delete_where_job, changes_sql.TRIPS_DELETE_WHERE_SQL),
    (trip_changes.zorder_job, changes_sql.TRIPS_ZORDER_SQL),
    (trip_changes.merge_corrections_job, messages_sql.TRIPS_MERGE_CORRECTIONS_SQL),
    (retail.customer_counts_job, changes_sql.CUSTOMER_COUNTS_SQL),
    (retail.customer_counts_merge_job, changes_sql.CUSTOMER_COUNTS_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_jobs_match_sql(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    check_against_sql(job(spark, data_dir), sql, data_dir, rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    msgs = spark.read.parquet(f"{data_dir}/trip_messages.parquet")
    check_against_sql(decode_trip_messages(msgs), messages_sql.DECODED_MESSAGES_SQL, data_dir, rel=1e-9)


def test_decode_edge_bodies(spark):
    # Bodies made up for the test: truncated, junk, NULL, 'null' markers and extra fields.
    rows = [(1, b"[2,2019-01-01 00:00:01,2019-01-01 00:10:00,1.5,x,1,N,186,7,1,1,0,0,0,0,0,1,99,98]"),
            (2, b"[null,2019-01-01 0:00:01,null]"), (3, None), (4, b"garbage"), (5, b"[,,]")]
    df = spark.createDataFrame(rows, "sequenceNumber long, body binary").withColumn(
        "enqueuedTime", F.current_timestamp())
    out = {r.sequenceNumber: r for r in decode_trip_messages(df).collect()}
    assert out[1].passenger_count is None and out[1].trip_distance is None and out[1].total_amount == 1.0
    assert out[1].PULocationID == "186"
    assert out[2].VendorID is None and out[2].tpep_pickup_datetime is None
    assert all(out[3][c] is None for c in ["VendorID", "total_amount"])
    assert out[4].VendorID == "garbage" and out[4].fare_amount is None
    assert out[5].VendorID == "" and out[5].store_and_fwd_flag is None


@pytest.fixture()
def small(spark):
    target = spark.createDataFrame(
        [(1, "a", 10), (2, "b", 20), (2, "b", 21), (None, "n", 30), (3, "c", None)],
        "k int, tag string, v int")
    source = spark.createDataFrame([(2, "B", None), (4, "d", 40), (None, "x", 50), (3, "C", 3)],
                                   "k int, tag string, v int")
    return target, source


def test_merge_semantics(small):
    target, source = small
    out = sorted(merge(target, source, ["k"]).collect(), key=lambda r: (r.k is None, r.k or 0, r.tag))
    got = [tuple(r) for r in out]
    assert got == [(1, "a", 10), (2, "B", None), (2, "B", None), (3, "C", 3), (4, "d", 40),
                   (None, "n", 30), (None, "x", 50)]


def test_merge_is_idempotent_for_non_null_keys(small):
    target, source = small
    keyed = source.filter("k is not null")
    once = merge(target, keyed, ["k"])
    twice = merge(once, keyed, ["k"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    # A NULL key never matches, so such a source row is inserted again on every run.
    again = merge(merge(target, source, ["k"]), source, ["k"])
    assert again.filter("k is null and tag = 'x'").count() == 2


def test_merge_additive_and_ambiguity(spark, small):
    target, source = small
    out = merge(target.dropDuplicates(["k"]), source, ["k"], {"v": lambda: F.col("t.v") + F.col("s.v")})
    assert {r.k: r.v for r in out.collect() if r.k in (1, 3)} == {1: 10, 3: None}
    dup = spark.createDataFrame([(1, "p", 1), (1, "q", 2)], "k int, tag string, v int")
    with pytest.raises(ValueError):
        merge(target, dup, ["k"], check_unique=True)


def test_upsert_replaces_whole_rows(small):
    target, source = small
    out = upsert(target, source, ["k"])
    assert sorted(r.tag for r in out.filter("k = 2").collect()) == ["B", "B"]


def test_update_delete(small):
    target, _ = small
    up = update(target, {"v": F.col("v") + 1, "tag": F.upper("tag")}, F.col("v") > 15)
    assert sorted((r.tag, r.v) for r in up.collect() if r.k == 2) == [("B", 21), ("B", 22)]
    assert up.count() == target.count()
    kept = delete(target, F.col("v") == 10)
    assert kept.count() == 4 and kept.filter("v is null").count() == 1
    assert delete(target).count() == 0


def test_insert_rows_casts_by_position(spark):
    table = spark.createDataFrame([(1, "x", 1.0, None)], "id long, s string, d double, t timestamp")
    out = insert_rows(table, [("a", 2.5, "2019-01-01 10:00:00"), ("b", "bad", "bad")], ["s", "d", "t"])
    rows = sorted(out.collect(), key=lambda r: r.s)
    assert rows[0].id is None and rows[0].d == 2.5 and rows[0].t is not None
    assert rows[1].d is None and rows[1].t is None
    assert rows[2].id == 1


def test_change_summary(spark):
    before = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d")], "id int, v string")
    after = spark.createDataFrame([(1, "a"), (2, None), (3, "C"), (5, "e")], "id int, v string")
    got = {r.change: r.rows for r in change_summary(before, after, ["id"]).collect()}
    assert got == {"inserted": 1, "updated": 1, "deleted": 1, "unchanged": 2}


def test_file_stats(spark, sf001):
    stats = trip_changes.file_stats_job(spark, sf001)
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    expected = {r.PULocationID: r["count"] for r in trips.groupBy("PULocationID").count().collect()}
    rows = stats.collect()
    assert {r.PULocationID: r.rows for r in rows} == expected
    assert all(r.files >= 1 and r.bytes > 0 for r in rows)
