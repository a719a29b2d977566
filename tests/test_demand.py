import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import demand
from lakeshore.sources.files import read_table_file
from tests.oracle import duckdb_frame

PLAIN_SQL = """
WITH p AS (SELECT PULocationID, tpep_pickup_datetime AT TIME ZONE 'UTC' AS t FROM trips WHERE tpep_pickup_datetime IS NOT NULL),
g AS (SELECT DISTINCT PULocationID, h FROM trips,
      (SELECT unnest(generate_series(TIMESTAMP '2019-12-01', TIMESTAMP '2019-12-31 23:00:00', INTERVAL 1 HOUR)) AS h)),
m AS (SELECT PULocationID, hour(t) AS c, count(*) / 334 AS m FROM p WHERE t < '2019-12-01' GROUP BY ALL),
d AS (SELECT PULocationID, date_trunc('hour', t) AS h, count(*) AS n FROM p GROUP BY ALL)
SELECT count(*) AS rows, CAST(sum(coalesce(n, 0)) AS BIGINT) AS trips, sqrt(avg((coalesce(m, 0) - coalesce(n, 0)) ** 2)) AS error
FROM g LEFT JOIN m ON m.PULocationID = g.PULocationID AND c = hour(g.h) LEFT JOIN d ON d.PULocationID = g.PULocationID AND d.h = g.h
"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1", "odd"])
def test_forecast_is_no_worse_than_the_hourly_mean(spark, data_root, scale):
    plain = duckdb_frame(PLAIN_SQL, f"{data_root}/{scale}").iloc[0]
    error = F.sqrt(F.avg((F.col("forecast") - F.col("trips")) ** 2))
    got = demand.forecast_job(spark, f"{data_root}/{scale}").agg(
        F.count(F.when(F.col("forecast") >= 0, 1)), F.sum("trips"), error).first()
    assert (got[0], got[1]) == (plain["rows"], plain["trips"])
    print(scale, got[2] / plain["error"])
    assert got[2] <= 1.02 * plain["error"]


def test_later_trips_do_not_change_the_forecast(spark, sf0001):
    trips = read_table_file(spark, sf0001, "trips")
    span = dt.datetime(2019, 1, 1), dt.datetime(2019, 12, 1), dt.datetime(2020, 1, 1)
    late = trips.filter("tpep_pickup_datetime >= '2019-12-01'")
    columns = ["PULocationID", "hour", "forecast"]
    before, after = (demand.forecast(t, *span).select(columns) for t in (trips, trips.union(late).union(late)))
    assert before.exceptAll(after).count() == 0
