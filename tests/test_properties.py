"""Laws of the operators on random small frames (Hypothesis), each checked by a direct computation."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshore.ml.features import split_label
from lakeshore.operators.changes import merge
from lakeshore.operators.relational import rank_rows
from lakeshore.plans import trips

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2019, 1, 1)

trip_rows = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(0, 1000)),
    st.one_of(st.none(), st.integers(1, 3000)),
    st.one_of(st.none(), st.integers(0, 4)),
    st.one_of(st.none(), st.floats(-50, 500, allow_nan=False)),
), min_size=0, max_size=40)


@SETTINGS
@given(rows=trip_rows)
def test_cleaning_accounts_for_every_trip(spark, rows):
    data = [(i, None if p is None else BASE + dt.timedelta(seconds=p),
             None if d is None else BASE + dt.timedelta(seconds=d), n, f, 0.5, 0.5, 0.0, 0.0, 0.3)
            for i, (p, d, n, f) in enumerate(rows)]
    df = spark.createDataFrame(data, "tripID long, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
                                     "passenger_count int, fare_amount double, extra double, mta_tax double, "
                                     "tip_amount double, tolls_amount double, improvement_surcharge double")
    got = {r.reason: r.rows for r in trips.reconcile_cleaning(df).collect()}
    assert sum(got.values()) == len(rows)
    assert got["clean"] == trips.clean_trips(df).count()
    expected_clean = sum(1 for p, d, n, _ in rows if p is not None and d is not None and n not in (None, 0))
    assert got["clean"] == expected_clean


keyed_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.integers(0, 100)), max_size=15)


@SETTINGS
@given(target=keyed_rows, source=keyed_rows)
def test_merge_row_count_and_idempotence(spark, target, source):
    t = spark.createDataFrame(target, "k int, v int")
    s_rows = {}
    for k, v in source:
        if k is not None:
            s_rows[k] = v  # one source row per non-NULL key
    s = spark.createDataFrame(list(s_rows.items()), "k int, v int")
    once = merge(t, s, ["k"])
    target_keys = {k for k, _ in target if k is not None}
    assert once.count() == len(target) + sum(1 for k in s_rows if k not in target_keys)
    got = sorted((r.k, r.v) for r in once.filter("k is not null").collect())
    expected = sorted([(k, s_rows.get(k, v)) for k, v in target if k is not None]
                      + [(k, v) for k, v in s_rows.items() if k not in target_keys])
    assert got == expected
    twice = merge(once, s, ["k"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 5))), max_size=60),
       parts=st.integers(1, 5))
def test_rank_equals_sql_rank(spark, values, parts):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(values)], "id int, g int, v int")
    got = {r.id: r.r for r in rank_rows(df, [F.col("v").desc()], "r", ["g"], num_partitions=parts).collect()}
    pdf = pd.DataFrame(values, columns=["g", "v"])
    if len(pdf):
        # SQL places NULLs last in a descending order; they tie with each other.
        filled = pdf["v"].astype("float").fillna(float("-inf"))
        expected = filled.groupby(pdf["g"]).rank(method="min", ascending=False).astype(int).tolist()
        assert [got[i] for i in range(len(values))] == expected
    else:
        assert got == {}


@SETTINGS
@given(ids=st.sets(st.integers(-10**12, 10**12), max_size=200), seed=st.integers(0, 1000))
def test_keyed_split_is_disjoint_complete_and_stable(spark, ids, seed):
    df = spark.createDataFrame([(i,) for i in ids], "tripID long")
    a = {r.tripID: r.s for r in df.select("tripID", split_label("tripID", seed=seed).alias("s")).collect()}
    b = {r.tripID: r.s for r in df.repartition(3).select("tripID", split_label("tripID", seed=seed).alias("s"))
         .collect()}
    assert a == b and set(a) == set(ids) and set(a.values()) <= {"train", "test"}
