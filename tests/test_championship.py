import datetime as dt

import pytest

from lakeshore.plans import championship, championship_sql
from tests.oracle import check_against_sql

CASES = [(championship.progression_job, championship_sql.CHAMPIONSHIP_PROGRESSION_SQL),
         (championship.review_job, championship_sql.SEASON_REVIEW_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_championship_matches_sql(spark, data_root, job, sql, scale):
    check_against_sql(job(spark, f"{data_root}/{scale}"), sql, f"{data_root}/{scale}", rel=1e-9)


def test_shared_title_and_missed_rounds(spark):
    """Two drivers tie for the title; one of them missed the first round."""
    results = spark.createDataFrame(
        [(1, 7, 10.0, 1), (2, 7, 0.0, None), (2, 8, 10.0, 1), (1, 9, 4.0, 3), (9, 9, 99.0, 1)],
        "raceId long, driverId long, points double, position int")
    races = spark.createDataFrame([(1, 2000, 3), (2, 2000, 5)], "raceId long, year int, round int")
    drivers = spark.createDataFrame([(7, ("A", "B")), (8, ("C", None))],
                                    "driverId long, name struct<forename string, surname string>")
    table = championship.progression(results, races, drivers)
    rows = {(r.round, r.driver_id): (r.driver_name, r.points, r.wins, r.place, r.gap) for r in table.collect()}
    assert len(rows) == 6 and rows[3, 8] == (None, 0.0, 0, 3, 10.0) and rows[5, 7] == ("A B", 10.0, 1, 1, 0.0)
    seen = {r.driver_id: (r.rounds, r.margin, r.led_since) for r in championship.review(table).collect()}
    assert seen == {7: (2, 6.0, 3), 8: (2, 6.0, 5)}
    assert spark.table("season_champions").count() == 2
