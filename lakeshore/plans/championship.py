"""How each season's championship went: the table after every round, and a review of the champions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.catalog import define_view
from lakeshore.functions import full_name
from lakeshore.session import new_work_dir
from lakeshore.sources.files import read_table_file

PROGRESSION = "championship_progression"
CHAMPIONS = "season_champions"


def progression(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Points, wins, place and gap to the leader of every driver of a season after each of its rounds.

    Drivers have a row for rounds they missed too. Results of unknown races drop out,
    and races of the same year and round count as one. Ties in points and wins share a place.
    """
    rounds = races.select("raceId", F.col("year").alias("race_year"), "round")
    scored = (results.select("raceId", F.col("driverId").alias("driver_id"), "points", "position").join(rounds, "raceId")
              .groupBy("race_year", "round", "driver_id")
              .agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
                   F.count(F.when(F.col("position") == 1, 1)).alias("wins")))
    held = scored.select("race_year", "round").distinct()
    grid = scored.select("race_year", "driver_id").distinct().join(held, "race_year")
    filled = grid.join(scored, ["race_year", "round", "driver_id"], "left").fillna(0, ["points", "wins"])
    so_far = Window.partitionBy("race_year", "driver_id").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    table = Window.partitionBy("race_year", "round")
    standing = (filled.withColumns({"points": F.sum("points").over(so_far), "wins": F.sum("wins").over(so_far)})
                .withColumns({"place": F.rank().over(table.orderBy(F.desc("points"), F.desc("wins"))),
                              "gap": F.max("points").over(table) - F.col("points")}))
    names = drivers.select(F.col("driverId").alias("driver_id"), full_name("name").alias("driver_name"))
    return standing.join(names, "driver_id", "left").select(
        "race_year", "round", "driver_id", "driver_name", "points", "wins", "place", "gap")


def progression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Championship table after every round of every season."""
    return progression(*(read_table_file(spark, data_dir, n) for n in ("results", "races", "drivers")))


CHAMPIONS_QUERY = f"""
WITH season AS (SELECT race_year, max(round) AS last_round, count(DISTINCT round) AS rounds
                FROM {PROGRESSION} GROUP BY race_year),
behind AS (SELECT race_year, driver_id, max(round) AS last_behind FROM {PROGRESSION} WHERE place > 1
           GROUP BY race_year, driver_id)
SELECT p.race_year, p.driver_id, p.driver_name, p.points, p.wins, CAST(s.rounds AS INT) AS rounds,
       coalesce(b.last_behind, -1) AS last_behind
FROM {PROGRESSION} p
JOIN season s ON p.race_year = s.race_year AND p.round = s.last_round
LEFT JOIN behind b ON p.race_year = b.race_year AND p.driver_id = b.driver_id
WHERE p.place = 1
"""

REVIEW_QUERY = f"""
WITH led AS (SELECT c.race_year, c.driver_id, min(p.round) AS led_since
        FROM {CHAMPIONS} c JOIN {PROGRESSION} p
          ON p.race_year = c.race_year AND p.driver_id = c.driver_id AND p.round > c.last_behind
        GROUP BY c.race_year, c.driver_id),
last_round AS (SELECT race_year, max(round) AS round FROM {PROGRESSION} GROUP BY race_year),
others AS (SELECT p.race_year, max(p.points) AS points FROM {PROGRESSION} p JOIN last_round l
             ON p.race_year = l.race_year AND p.round = l.round WHERE p.place > 1 GROUP BY p.race_year)
SELECT c.race_year, c.driver_id, c.driver_name, c.points, c.wins, c.rounds, c.points - o.points AS margin, l.led_since
FROM {CHAMPIONS} c
JOIN led l ON l.race_year = c.race_year AND l.driver_id = c.driver_id
LEFT JOIN others o ON o.race_year = c.race_year
"""


def review(table: DataFrame) -> DataFrame:
    """Champions of every season, their lead over the best other driver, and the round since which they led.

    Defines the views ``championship_progression`` and ``season_champions`` for further queries.
    """
    spark = table.sparkSession
    define_view(spark, PROGRESSION, table)
    define_view(spark, CHAMPIONS, CHAMPIONS_QUERY)
    return spark.sql(REVIEW_QUERY)


def review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season review; the progression is written once and read by every step."""
    path = new_work_dir(spark, PROGRESSION)
    progression_job(spark, data_dir).write.parquet(path)
    return review(spark.read.parquet(path))
