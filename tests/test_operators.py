"""Edge cases of the shared operators on small frames built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore import catalog
from lakeshore.functions import combine_timestamp, event_date, full_name, random_bucket, strip_brackets
from lakeshore.operators import cleaning as C
from lakeshore.operators import relational as R


@pytest.fixture()
def fares(spark):
    rows = [(1, "1", 50.0, 2), (2, "2", 150.0, 0), (3, "x", -5.0, None), (4, "", None, 1), (5, "2", 100.0, 3)]
    return spark.createDataFrame(rows, "tripID long, VendorID string, fare_amount double, passenger_count int")


def test_conform_ignores_absent_names(fares):
    out = C.conform(fares, rename={"fare_amount": "fare", "nope": "x"}, drop=["VendorID", "missing"])
    assert out.columns == ["tripID", "fare", "passenger_count"]


def test_lineage_and_stamp(spark, fares):
    at = dt.datetime(2021, 3, 21, 12, 0)
    out = C.stamp(C.add_lineage(fares, "api", None), "ingestion_date", at).collect()
    assert {r.data_source for r in out} == {"api"} and {r.file_date for r in out} == {None}
    assert {r.ingestion_date for r in out} == {at}


def test_cast_and_where_equal_never_fail(spark, fares):
    typed = C.cast_columns(fares, {"VendorID": "int"})
    assert [r.VendorID for r in typed.orderBy("tripID").collect()] == [1, 2, None, None, 2]
    assert sorted(r.tripID for r in C.where_equal(fares, "VendorID", 2).collect()) == [2, 5]


def test_where_bounds_all_and_any(fares):
    both = C.where_bounds(fares, {"fare_amount": (0, 100, False)})
    assert sorted(r.tripID for r in both.collect()) == [1]
    either = C.where_bounds(fares, {"fare_amount": (None, 0, True), "passenger_count": (3, None, True)}, "any")
    assert sorted(r.tripID for r in either.collect()) == [3, 5]


def test_null_rows_and_sentinel_split(fares):
    assert sorted(r.tripID for r in C.rows_with_nulls(fares, ["fare_amount", "passenger_count"]).collect()) == [3, 4]
    assert C.drop_nulls(fares, ["fare_amount", "passenger_count"], "all").count() == 5
    zero, rest = C.split_sentinel(fares, "passenger_count", 0)
    assert [r.tripID for r in zero.collect()] == [2] and sorted(r.tripID for r in rest.collect()) == [1, 4, 5]


def test_impute_outliers_uses_in_range_mean(fares):
    out = {r.tripID: r.fare_amount for r in C.impute_outliers(fares, "fare_amount", 100, 0).collect()}
    assert out[2] == pytest.approx(75.0) and out[4] is None and out[3] == -5.0
    every = {r.tripID: r.fare_amount for r in C.impute_outliers(fares, "fare_amount", 100).collect()}
    assert every[2] == pytest.approx((50.0 - 5.0 + 100.0) / 3)


def test_reconcile_always_lists_every_label(spark, fares):
    rules = [("no_fare", F.col("fare_amount").isNull()), ("zero", F.col("passenger_count") == 0)]
    got = {r.reason: r.rows for r in C.reconcile(fares.filter("tripID = 1"), rules).collect()}
    assert got == {"no_fare": 0, "zero": 0, "clean": 1}


def test_recompute_total_repeats_parts(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, None)], "a double, b double")
    got = [r.t for r in C.recompute_total(df, ["a", "b", "b"], "t").collect()]
    assert got == [5.0, None]


def test_summarize_count_frequency(fares):
    s = R.summarize(fares, "fare_amount", "fare").first()
    assert (s.min_fare, s.max_fare, s.sum_fare) == (-5.0, 150.0, 295.0) and s.rounded_avg == 74.0
    assert R.count_rows(fares, F.col("fare_amount") > 60).first().rows == 2
    freq = R.frequency(fares, ["VendorID"], "n").collect()
    assert freq[0].n == 2 and sum(r.n for r in freq) == 5


def test_top_k_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, 7.0), (4, 5.0)], "id long, v double")
    got = [r.id for r in R.top_k(df, F.col("v"), 3, [F.col("id")]).collect()]
    assert got == [3, 1, 4]


def test_keep_members_adds_no_duplicates(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, v int")
    members = spark.createDataFrame([("a",), ("a",)], "k string")
    assert sorted(r.v for r in R.keep_members(left, members, "k").collect()) == [1, 3]


def test_broadcast_only_when_small(spark):
    small = spark.range(10)
    assert R.fits(small, 10) and not R.fits(small, 9)


def test_cached_releases(spark):
    df = spark.range(100)
    with R.cached(df) as c:
        assert c.count() == 100 and c.is_cached
    assert not df.is_cached


def test_column_functions(spark):
    df = spark.createDataFrame([(("Ann ", "Lee"), "2020-01-02", "10:00:00", "[a,b]"),
                                ((None, "X"), None, "10:00:00", None)],
                               "name struct<forename:string,surname:string>, d string, t string, b string")
    out = df.select(full_name("name").alias("n"), combine_timestamp(F.to_date("d"), "t").alias("ts"),
                    strip_brackets("b").alias("s"), random_bucket(F.lit(7), 100, 5).alias("r")).collect()
    assert out[0].n == "Ann  Lee" and out[0].ts == dt.datetime(2020, 1, 2, 10) and out[0].s == "a,b"
    assert out[1].n is None and out[1].ts is None and out[1].s is None
    assert out[0].r == out[1].r and 0 <= out[0].r < 100


def test_views_and_zones(spark, scratch):
    spark.range(5).createOrReplaceTempView("nums")
    v = catalog.define_view(spark, "evens", "SELECT id FROM nums WHERE id % 2 = 0")
    assert v.count() == 3
    catalog.define_view(spark, "big_evens", spark.table("evens").filter("id > 0"))
    assert spark.table("big_evens").count() == 2
    catalog.create_zone(spark, "scratch_zone", f"{scratch}/zone")
    spark.range(3).write.saveAsTable("scratch_zone.t")
    catalog.reset_zone(spark, "scratch_zone", f"{scratch}/zone")
    assert not spark.catalog.tableExists("scratch_zone.t")
    with pytest.raises(ValueError):
        catalog.reset_zone(spark, "scratch_zone", scratch, protected=[f"{scratch}/raw"])
    spark.range(4).write.parquet(f"{scratch}/files")
    assert catalog.read_files_sql(spark, f"{scratch}/files").count() == 4


def test_command_line_lists_and_runs_jobs(spark, sf001, scratch, capsys):
    from lakeshore.__main__ import available_jobs, main
    jobs = available_jobs()
    assert "racing.driver_standings_job" in jobs and "streaming.jobs.vendor_daily_job" in jobs
    assert main(["list"]) == 0 and "trips.fare_summary_job" in capsys.readouterr().out
    assert main(["trips.fare_summary_job", sf001, "--out", f"{scratch}/summary"]) == 0
    assert spark.read.parquet(f"{scratch}/summary").count() == 1


def test_jdbc_reader_needs_exactly_one_of_table_or_query(spark):
    from lakeshore.sources.jdbc import read_jdbc
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none:test", table="t", query="select 1")
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none:test")


def test_reset_zone_refuses_a_zone_made_elsewhere(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS foreign_zone LOCATION '{scratch}/foreign'")
    spark.range(2).write.saveAsTable("foreign_zone.keep")
    with pytest.raises(ValueError):
        catalog.reset_zone(spark, "foreign_zone", f"{scratch}/foreign")
    assert spark.table("foreign_zone.keep").count() == 2


def test_null_keys_are_ranked_and_kept(spark):
    rows = spark.createDataFrame([(None, 5), (None, 7), (1, 5), (1, 5)], "k int, v int")
    ranked = R.rank_rows(rows, [F.col("v").desc()], "rank", ["k"]).collect()
    assert sorted((r.k or 0, r.v, r["rank"]) for r in ranked) == [(0, 5, 2), (0, 7, 1), (1, 5, 1), (1, 5, 1)]
    assert R.keep_members(rows, rows.filter("k is null"), "k").count() == 2


def test_size_check_adds_up_before_the_single_task(spark):
    wide = spark.range(100).select(F.repeat(F.lit("x"), 1000).alias("text"))
    assert R.fits(wide, 100, 200_000) and not R.fits(wide, 100, 50_000)
    plan = wide.agg(F.sum(R.row_bytes(wide)))._jdf.queryExecution().toString()
    assert "partial_sum" in plan and "Limit" not in plan


def test_dates_of_timestamps_and_epoch_seconds(spark):
    row = spark.range(1).select(event_date(F.lit(86_400 * 365)).alias("a"),
                                event_date(F.lit("2020-02-29 23:59:59").cast("timestamp")).alias("b")).first()
    assert (str(row.a), str(row.b)) == ("1971-01-01", "2020-02-29")


def test_rank_keeps_columns_of_any_name(spark):
    own = ["_pid", "_local", "_n", "_off", "_of_k"]
    rows = spark.createDataFrame([("a", i, *range(5)) for i in (3, 1, 2)], ["k", "v", *own])
    ranked = R.rank_rows(rows, [F.col("v").asc()], "rank", ["k"])
    assert ranked.columns == [*rows.columns, "rank"]
    assert sorted(tuple(r) for r in ranked.collect()) == [("a", i, *range(5), i) for i in (1, 2, 3)]
