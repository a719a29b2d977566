import pytest
from pyspark.sql import functions as F

from lakeshore.plans import racing, racing_sql
from tests.oracle import check_against_sql

CASES = [
    (racing.race_circuits_job, racing_sql.RACE_CIRCUITS_SQL),
    (racing.calculated_race_results_job, racing_sql.CALCULATED_RACE_RESULTS_SQL),
    (racing.driver_standings_job, racing_sql.DRIVER_STANDINGS_SQL),
    (racing.constructor_standings_job, racing_sql.CONSTRUCTOR_STANDINGS_SQL),
    (racing.dominant_drivers_job, racing_sql.DOMINANT_DRIVERS_SQL),
    (racing.dominant_teams_job, racing_sql.DOMINANT_TEAMS_SQL),
    (racing.dominant_driver_rank_job, racing_sql.DOMINANT_DRIVER_RANK_SQL),
    (racing.dominant_team_rank_job, racing_sql.DOMINANT_TEAM_RANK_SQL),
    (racing.top_drivers_by_year_job, racing_sql.TOP_DRIVERS_BY_YEAR_SQL),
    (racing.top_teams_by_year_job, racing_sql.TOP_TEAMS_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_racing_matches_sql(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    check_against_sql(job(spark, data_dir), sql, data_dir)


def test_race_results_columns_and_order(spark, sf001):
    df = racing.race_results_job(spark, sf001)
    assert df.columns == ["race_year", "race_name", "race_date", "circuit_location", "driver_name",
                          "driver_number", "driver_nationality", "team", "grid", "race_time", "points",
                          "fastest_lap", "position", "created_date"]
    assert df.select(F.countDistinct("created_date")).first()[0] == 1
    ordered = racing.race_results(*[spark.read.parquet(f"{sf001}/{n}.parquet") for n in
                                    ["results", "races", "circuits", "drivers", "constructors"]])
    points = [r.points for r in ordered.collect()]
    assert points == sorted(points, reverse=True)


def test_rerun_replaces_table(spark, sf001):
    first = racing.calculated_race_results_job(spark, sf001).count()
    second = racing.calculated_race_results_job(spark, sf001).count()
    assert first == second


def test_rank_ties_share_and_leave_gap(spark):
    from lakeshore.operators.relational import rank_rows
    rows = [(2020, "a", 10.0, 1), (2020, "b", 10.0, 1), (2020, "c", 8.0, 0), (2020, "d", 10.0, 2),
            (2021, "e", 1.0, 0), (2021, "f", None, 0)]
    df = spark.createDataFrame(rows, "y int, k string, p double, w int")
    out = rank_rows(df, [F.col("p").desc(), F.col("w").desc()], "rank", ["y"], num_partitions=3)
    got = {r.k: r["rank"] for r in out.collect()}
    assert got == {"d": 1, "a": 2, "b": 2, "c": 4, "e": 1, "f": 2}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_standings_from_the_processed_zone(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    check_against_sql(racing.processed_driver_standings_job(spark, data_dir), racing_sql.DRIVER_STANDINGS_SQL,
                      data_dir)
    check_against_sql(spark.table("presentation.constructor_standings"), racing_sql.CONSTRUCTOR_STANDINGS_SQL,
                      data_dir)
    check_against_sql(spark.table("presentation.calculated_race_results"),
                      racing_sql.CALCULATED_RACE_RESULTS_SQL, data_dir)
    direct = racing.race_result_rows(*[spark.read.parquet(f"{data_dir}/{n}.parquet") for n in
                                       ["results", "races", "circuits", "drivers", "constructors"]])
    from_zone = spark.table("presentation.race_results").drop("created_date")
    assert direct.exceptAll(from_zone).count() == 0 and from_zone.exceptAll(direct).count() == 0
