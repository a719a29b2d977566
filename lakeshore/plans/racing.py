"""Motor-racing presentation layer: race results, season standings, dominance rankings.

The results table is the fact table; races, circuits, drivers and constructors
are dimensions. Fixed reference lists (circuits, constructors) are broadcast
behind a row-count check; the growing dimensions are left to AQE, which
broadcasts them only when their measured size allows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.catalog import create_table_as, create_zone
from lakeshore.functions import combine_timestamp, full_name
from lakeshore.operators.cleaning import stamp
from lakeshore.operators.relational import join, keep_members, rank_rows
from lakeshore.plans.ingest import ingest_all_job
from lakeshore.session import zone_location
from lakeshore.sources.files import read_table_file

PRESENTATION = "presentation"


def load_racing(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five racing tables the presentation jobs read."""
    names = ["results", "races", "circuits", "drivers", "constructors"]
    return {n: read_table_file(spark, data_dir, n) for n in names}


def feed_results(results: DataFrame) -> DataFrame:
    """Delivered results narrowed to the presentation columns."""
    return results.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"), "grid", "points", "position",
        F.col("time").alias("race_time"), F.col("fastestLap").alias("fastest_lap"))


def feed_races(races: DataFrame) -> DataFrame:
    """Delivered races with their start timestamp built from date and time."""
    return races.select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("name").alias("race_name"),
        combine_timestamp("date", "time").alias("race_date"), F.col("circuitId").alias("circuit_id"))


def feed_circuits(circuits: DataFrame) -> DataFrame:
    """Delivered circuits narrowed to id and location."""
    return circuits.select(F.col("circuitId").alias("circuit_id"), F.col("location").alias("circuit_location"))


def feed_drivers(drivers: DataFrame) -> DataFrame:
    """Delivered drivers with the full name as one text."""
    return drivers.select(
        F.col("driverId").alias("driver_id"), full_name("name").alias("driver_name"),
        F.col("number").alias("driver_number"), F.col("nationality").alias("driver_nationality"))


def feed_teams(constructors: DataFrame) -> DataFrame:
    """Delivered constructors as team names by id."""
    return constructors.select(F.col("constructorId").alias("constructor_id"), F.col("name").alias("team"))


def feed_parts(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
               constructors: DataFrame) -> dict[str, DataFrame]:
    """The five racing tables as delivered, narrowed to the columns the presentation joins use."""
    return {"results": feed_results(results), "races": feed_races(races), "circuits": feed_circuits(circuits),
            "drivers": feed_drivers(drivers), "teams": feed_teams(constructors)}


def processed_parts(spark: SparkSession, zone: str = "processed") -> dict[str, DataFrame]:
    """The same narrowed frames read from the processed zone the loading jobs fill."""
    t = {n: spark.table(f"{zone}.{n}") for n in ["results", "races", "circuits", "drivers", "constructors"]}
    return {
        "results": t["results"].select("race_id", "driver_id", "constructor_id", "grid", "points", "position",
                                       F.col("time").alias("race_time"), "fastest_lap"),
        "races": t["races"].select("race_id", "race_year", F.col("name").alias("race_name"),
                                   F.col("race_timestamp").alias("race_date"), "circuit_id"),
        "circuits": t["circuits"].select("circuit_id", F.col("location").alias("circuit_location")),
        "drivers": t["drivers"].select("driver_id", F.col("name").alias("driver_name"),
                                       F.col("number").alias("driver_number"),
                                       F.col("nationality").alias("driver_nationality")),
        "teams": t["constructors"].select("constructor_id", F.col("name").alias("team")),
    }


def circuits_of_races(parts: dict[str, DataFrame]) -> DataFrame:
    """Races with their circuit's location; races with an unknown circuit drop out."""
    return join(parts["races"], parts["circuits"], "circuit_id", strategy="broadcast").drop("circuit_id")


def result_rows(parts: dict[str, DataFrame]) -> DataFrame:
    """Every result with race, circuit, driver and team details (no order, no load time)."""
    out = (join(parts["results"], circuits_of_races(parts), "race_id")
           .join(parts["drivers"], "driver_id")
           .transform(lambda d: join(d, parts["teams"], "constructor_id", strategy="broadcast")))
    return out.select("race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
                      "driver_nationality", "team", "grid", "race_time", "points", "fastest_lap", "position")


def rescored_rows(parts: dict[str, DataFrame], cutoff: int = 10) -> DataFrame:
    """Top-``cutoff`` finishes rescored on one scale: ``cutoff + 1 - position`` points."""
    res = parts["results"].filter(F.col("position").between(1, cutoff)).select(
        "race_id", "driver_id", "constructor_id", "position", "points")
    out = (res.join(parts["drivers"].select("driver_id", "driver_name"), "driver_id")
           .transform(lambda d: join(d, parts["teams"].withColumnRenamed("team", "team_name"), "constructor_id",
                                     strategy="broadcast"))
           .join(parts["races"].select("race_id", "race_year"), "race_id"))
    return out.select("race_year", "team_name", "driver_name", "position", "points",
                      (F.lit(cutoff + 1) - F.col("position")).cast("int").alias("calculated_points"))


def race_circuits(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Races with their circuit's location, from the delivered tables."""
    return circuits_of_races({"races": feed_races(races), "circuits": feed_circuits(circuits)})


def race_result_rows(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                     constructors: DataFrame) -> DataFrame:
    """Every result with race, circuit, driver and team details, from the delivered tables.

    ``fastest_lap`` is the lap number on which the fastest lap was set.
    """
    return result_rows(feed_parts(results, races, circuits, drivers, constructors))


def by_points(rows: DataFrame) -> DataFrame:
    """Most points first. Most results have none, so other columns spread them over the sort's tasks."""
    return rows.orderBy(F.col("points").desc(), "race_year", "race_name", "driver_name")


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                 constructors: DataFrame, created_at: _dt.datetime | None = None) -> DataFrame:
    """The race-results presentation rows, stamped with one creation time and ordered by points."""
    rows = race_result_rows(results, races, circuits, drivers, constructors)
    return by_points(stamp(rows, "created_date", created_at))


def standings(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Points and wins per group in each year, ranked within the year.

    Ranked by points, then wins; equal (points, wins) share a rank and leave a
    gap. Partial aggregation runs before the shuffle, so a large group costs
    no more than a small one.
    """
    totals = rows.groupBy("race_year", *keys).agg(
        F.sum("points").alias("total_points"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"))
    return rank_rows(totals, [F.col("total_points").desc(), F.col("wins").desc()], "rank", ["race_year"])


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    """Season standings per (year, nationality, driver name, team)."""
    out = standings(race_results_df, ["driver_nationality", "driver_name", "team"])
    return out.select("race_year", "driver_nationality", "driver_name", "team", "total_points", "wins", "rank")


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    """Season standings per (year, team); constructors sharing a name are one team."""
    out = standings(race_results_df, ["team"])
    return out.select("race_year", "team", "total_points", "wins", "rank")


def calculated_results(results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame,
                       cutoff: int = 10) -> DataFrame:
    """Top-``cutoff`` finishes rescored on one scale, from the delivered tables."""
    parts = {"results": feed_results(results), "drivers": feed_drivers(drivers),
             "teams": feed_teams(constructors), "races": feed_races(races)}
    return rescored_rows(parts, cutoff)


def _entity_totals(calc: DataFrame, entity: str, min_races: int) -> DataFrame:
    return (calc.groupBy(entity)
            .agg(F.count(F.lit(1)).alias("total_races"),
                 F.sum("calculated_points").cast("bigint").alias("total_points"))
            .filter(F.col("total_races") >= min_races)
            .withColumn("avg_points", F.col("total_points") / F.col("total_races")))


def dominance(calc: DataFrame, entity: str, min_races: int, years: tuple[int, int] | None = None) -> DataFrame:
    """Entities with at least ``min_races`` rescored finishes, best mean first."""
    if years is not None:
        calc = calc.filter(F.col("race_year").between(*years))
    return _entity_totals(calc, entity, min_races).orderBy(F.col("avg_points").desc())


def dominance_rank(calc: DataFrame, entity: str, min_races: int, rank_name: str) -> DataFrame:
    """All-time rank by mean rescored points, among entities over the threshold."""
    totals = _entity_totals(calc, entity, min_races)
    ranked = rank_rows(totals, [F.col("avg_points").desc()], rank_name)
    return ranked.select(entity, "total_races", "total_points", "avg_points", rank_name)


def leaders_by_year(calc: DataFrame, entity: str, top: int, min_races: int) -> DataFrame:
    """Year-by-year rescored points of the entities ranked ``top`` or better all-time."""
    leaders = dominance_rank(calc, entity, min_races, "_rank").filter(F.col("_rank") <= top)
    rows = keep_members(calc, leaders, entity)
    return (rows.groupBy("race_year", entity)
            .agg(F.count(F.lit(1)).alias("total_races"),
                 F.sum("calculated_points").cast("bigint").alias("total_points"),
                 F.avg("calculated_points").alias("avg_points"))
            .orderBy(F.col("race_year").asc(), F.col("avg_points").desc()))


# Jobs over a data folder -------------------------------------------------------------------------------


def _presentation(spark: SparkSession) -> str:
    create_zone(spark, PRESENTATION, zone_location(spark, PRESENTATION))
    return PRESENTATION


def _calc(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_racing(spark, data_dir)
    return calculated_results(t["results"], t["drivers"], t["constructors"], t["races"])


def race_circuits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races with the location of their circuit."""
    t = load_racing(spark, data_dir)
    return race_circuits(t["races"], t["circuits"])


def race_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace the presentation race_results table."""
    t = load_racing(spark, data_dir)
    zone = _presentation(spark)
    rr = race_results(t["results"], t["races"], t["circuits"], t["drivers"], t["constructors"])
    return by_points(create_table_as(spark, f"{zone}.race_results", rr))


def _race_results_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_racing(spark, data_dir)
    return race_result_rows(t["results"], t["races"], t["circuits"], t["drivers"], t["constructors"])


def driver_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace the presentation driver_standings table."""
    zone = _presentation(spark)
    return create_table_as(spark, f"{zone}.driver_standings", driver_standings(_race_results_rows(spark, data_dir)))


def constructor_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace the presentation constructor_standings table."""
    zone = _presentation(spark)
    return create_table_as(spark, f"{zone}.constructor_standings",
                           constructor_standings(_race_results_rows(spark, data_dir)))


def calculated_race_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the presentation calculated_race_results table."""
    zone = _presentation(spark)
    return create_table_as(spark, f"{zone}.calculated_race_results", _calc(spark, data_dir))


def dominant_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers with at least 50 top-ten finishes in 2001-2020, best mean rescored points first."""
    return dominance(_calc(spark, data_dir), "driver_name", 50, (2001, 2020))


def dominant_teams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams with at least 100 top-ten finishes, best mean rescored points first."""
    return dominance(_calc(spark, data_dir), "team_name", 100)


def dominant_driver_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time rank of drivers by mean rescored points, at least 50 top-ten finishes."""
    return dominance_rank(_calc(spark, data_dir), "driver_name", 50, "driver_rank")


def dominant_team_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time rank of teams by mean rescored points, at least 100 top-ten finishes."""
    return dominance_rank(_calc(spark, data_dir), "team_name", 100, "team_rank")


def top_drivers_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-by-year rescored points of the ten all-time dominant drivers."""
    return leaders_by_year(_calc(spark, data_dir), "driver_name", 10, 50)


def presentation_from_processed(spark: SparkSession, processed: str = "processed") -> DataFrame:
    """Replace the four presentation tables from the processed zone; returns the driver standings.

    This is the lake's transformation step: it runs after the loading jobs and
    reads only what they wrote.
    """
    zone = _presentation(spark)
    parts = processed_parts(spark, processed)
    rows = result_rows(parts)
    create_table_as(spark, f"{zone}.race_results", by_points(stamp(rows, "created_date")))
    create_table_as(spark, f"{zone}.constructor_standings", constructor_standings(rows))
    create_table_as(spark, f"{zone}.calculated_race_results", rescored_rows(parts))
    return create_table_as(spark, f"{zone}.driver_standings", driver_standings(rows))


def processed_driver_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight feeds into the processed zone, then build the presentation tables from it."""
    status = ingest_all_job(spark, data_dir)
    failed = status.filter(F.col("status") != "Success").limit(1).collect()
    if failed:
        raise RuntimeError(f"loading stopped at feed {failed[0].feed}: {failed[0].status}")
    return presentation_from_processed(spark)


def top_teams_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-by-year rescored points of the five all-time dominant teams."""
    return leaders_by_year(_calc(spark, data_dir), "team_name", 5, 100)
