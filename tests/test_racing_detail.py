import pytest

from lakeshore.functions import clock_millis
from lakeshore.plans import racing_detail, racing_detail_sql
from tests.oracle import check_against_sql

CASES = [
    (racing_detail.driver_race_pace_job, racing_detail_sql.DRIVER_RACE_PACE_SQL),
    (racing_detail.pit_stop_summary_job, racing_detail_sql.PIT_STOP_SUMMARY_SQL),
    (racing_detail.qualifying_times_job, racing_detail_sql.QUALIFYING_TIMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_detail_matches_sql(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    check_against_sql(job(spark, data_dir), sql, data_dir, rel=1e-9)


def test_clock_millis(spark):
    rows = [("1:07.986",), ("24.467",), ("38:00.354",), ("\\N",), ("",), (None,), ("1:7.9",), ("TBC",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(clock_millis("t")).collect()]
    assert got == [67986, 24467, 2280354, None, None, None, None, None]


def test_untimed_driver_ranks_last(spark):
    rows = [(1, 7, 1, 1, 1, "1:10.000", None, None), (2, 7, 2, 1, 2, "\\N", "\\N", None),
            (3, 7, 3, 1, 3, "1:09.500", "1:08.000", None)]
    df = spark.createDataFrame(rows, "qualifyingId long, raceId long, driverId long, constructorId long, "
                                     "number int, q1 string, q2 string, q3 string")
    got = {r.driver_id: (r.best_ms, r.best_rank) for r in racing_detail.qualifying_times(df).collect()}
    assert got == {3: (68000, 1), 1: (70000, 2), 2: (None, 3)}
