import json

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import trips, trips_sql
from lakeshore.sources.schemas import TRIPS
from tests.oracle import check_against_sql

CASES = [
    (trips.clean_trips_job, trips_sql.TRIPS_CLEAN_SQL),
    (trips.reconcile_cleaning_job, trips_sql.TRIPS_CLEAN_RECONCILE_SQL),
    (trips.null_time_trips_job, trips_sql.NULL_TIME_TRIPS_SQL),
    (trips.zero_passenger_split_job, trips_sql.ZERO_PASSENGER_SPLIT_SQL),
    (trips.fare_outlier_repair_job, trips_sql.FARE_OUTLIER_REPAIR_SQL),
    (trips.total_recompute_job, trips_sql.TOTAL_RECOMPUTE_SQL),
    (trips.trip_date_parts_job, trips_sql.TRIP_DATE_PARTS_SQL),
    (trips.trips_by_hour_bucket_job, trips_sql.TRIPS_BY_HOUR_BUCKET_SQL),
    (trips.trip_speed_job, trips_sql.TRIP_SPEED_SQL),
    (trips.trips_for_location_job, trips_sql.TRIPS_FOR_LOCATION_SQL),
    (trips.trips_per_payment_type_job, trips_sql.TRIPS_PER_PAYMENT_TYPE_SQL),
    (trips.fare_summary_job, trips_sql.FARE_SUMMARY_SQL),
    (trips.distance_by_payment_job, trips_sql.DISTANCE_BY_PAYMENT_AND_FLAG_SQL),
    (trips.revenue_by_location_job, trips_sql.REVENUE_BY_PICKUP_LOCATION_SQL),
    (trips.revenue_by_location_broadcast_job, trips_sql.REVENUE_BY_PICKUP_LOCATION_SQL),
    (trips.top_absolute_fares_job, trips_sql.TOP_ABSOLUTE_FARES_SQL),
    (trips.fare_buckets_job, trips_sql.FARE_BUCKETS_SQL),
    (trips.top_pickup_locations_job, trips_sql.TOP_PICKUP_LOCATIONS_SQL),
    (trips.trip_zone_enrichment_job, trips_sql.TRIP_ZONE_ENRICHMENT_SQL),
    (trips.representative_trips_job, trips_sql.REPRESENTATIVE_TRIPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trips_match_sql(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    check_against_sql(job(spark, data_dir), sql, data_dir, rel=1e-9)


def test_ordered_outputs(spark, sf001):
    pay = [r.trips for r in trips.trips_per_payment_type_job(spark, sf001).collect()]
    assert pay == sorted(pay, reverse=True)
    rev = [r.sum_of_fares for r in trips.revenue_by_location_job(spark, sf001).collect()]
    assert rev == sorted(rev, reverse=True)
    top = trips.top_absolute_fares_job(spark, sf001).collect()
    assert [r.total_fare for r in top] == sorted([r.total_fare for r in top], reverse=True)


def test_revenue_same_for_both_strategies(spark, sf001):
    t = trips.load_trips(spark, sf001)
    fares, pairs = t.select("tripID", "total_amount"), t.select("tripID", "PULocationID")
    a = {r.PULocationID: r.sum_of_fares for r in trips.revenue_by_location(fares, pairs, "broadcast").collect()}
    b = {r.PULocationID: r.sum_of_fares for r in trips.revenue_by_location(fares, pairs, "merge").collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-6 for k in a if a[k] is not None)


def test_cleaning_conserves_rows(spark, sf001):
    recon = {r.reason: r.rows for r in trips.reconcile_cleaning_job(spark, sf001).collect()}
    total = trips.load_trips(spark, sf001).count()
    assert sum(recon.values()) == total
    assert recon["clean"] == trips.clean_trips_job(spark, sf001).count()


def test_hour_bucket_labels_and_nulls(spark):
    rows = [(1, "2019-01-01 00:00:00"), (2, "2019-01-01 03:59:59"), (3, "2019-01-01 04:00:00"),
            (4, "2019-01-01 23:10:00"), (5, None)]
    df = spark.createDataFrame(rows, "tripID long, t string").select(
        "tripID", F.to_timestamp("t").alias("tpep_pickup_datetime"))
    got = {r.hour_bucket: r.trips for r in trips.trips_by_hour_bucket(df).collect()}
    assert got == {"0to4": 2, "4to8": 1, "20to24": 1, None: 1}
    legacy = ["0to4", "4to8", "8to12", "12to16", "16to20", "16to24"]
    got = {r.hour_bucket: r.trips for r in trips.trips_by_hour_bucket(df, 4, legacy).collect()}
    assert got["16to24"] == 1


def test_speed_zero_duration_is_null(spark):
    rows = [(1, "2019-01-01 00:00:00", "2019-01-01 00:00:00", 1.0),
            (2, "2019-01-01 00:00:00", "2019-01-01 00:30:00", 10.0),
            (3, "2019-01-01 00:30:00", "2019-01-01 00:00:00", 1.0)]
    df = spark.createDataFrame(rows, "tripID long, p string, d string, trip_distance double").select(
        "tripID", F.to_timestamp("p").alias("tpep_pickup_datetime"),
        F.to_timestamp("d").alias("tpep_dropoff_datetime"), "trip_distance")
    got = {r.tripID: (r.duration_seconds, r.speed_mph) for r in trips.trip_speed(df).collect()}
    assert got == {1: (0, None), 2: (1800, 20.0), 3: (-1800, -2.0)}


def test_fare_bucket_examples(spark):
    df = spark.createDataFrame([(1, 230.0), (2, -574.0), (3, 250.0), (4, 0.5), (5, None)],
                               "tripID long, total_amount double")
    got = {r.tripID: r.fare100 for r in trips.fare_buckets(df).collect()}
    assert got == {1: 2.0, 2: 6.0, 3: 3.0}


def test_message_bodies_round_trip(spark, sf001, scratch):
    df = trips.trip_rows_to_json_job(spark, sf001, out=f"{scratch}/bodies")
    parsed = df.select(F.from_json("body", TRIPS).alias("r")).select("r.*")
    original = trips.load_trips(spark, sf001)
    assert parsed.exceptAll(original).count() == 0 and original.exceptAll(parsed).count() == 0
    first = json.loads(df.first().body)
    assert list(first)[0] == "tripID"
    assert all(v is not None for v in first.values())
    assert spark.read.text(f"{scratch}/bodies").count() == original.count()


def test_repartition_report(spark, sf001):
    rep = trips.trip_repartition_job(spark, sf001, 4)
    rows = rep.collect()
    cleaned = trips.clean_trips(trips.load_trips(spark, sf001)).count()
    for method in ("repartition", "coalesce"):
        assert sum(r.rows for r in rows if r.method == method) == cleaned
    assert len([r for r in rows if r.method == "repartition"]) == 4
