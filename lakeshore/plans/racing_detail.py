"""Race detail: lap pace, pit stops and qualifying times per driver.

These read the three detailed feeds of the lake (lap times, pit stops,
qualifying). Aggregates run partially before the shuffle; the per-race ranks
are windows over one row per driver in a race, so each window group is as
large as a race's field of entrants, never a share of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import clock_millis
from lakeshore.sources.files import read_table_file


def driver_race_pace(lap_times: DataFrame) -> DataFrame:
    """Laps, best, mean and total lap time per driver in each race, ranked by mean pace within the race."""
    per_driver = lap_times.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("best_lap_ms"),
        F.avg("milliseconds").alias("mean_lap_ms"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"))
    race = Window.partitionBy("race_id").orderBy(F.col("mean_lap_ms").asc_nulls_last())
    return per_driver.withColumn("pace_rank", F.rank().over(race))


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, total, mean and shortest stop time, and the first stop's lap, per driver in each race."""
    return pit_stops.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_pit_ms"),
        F.avg("milliseconds").alias("mean_pit_ms"),
        F.min("milliseconds").alias("shortest_pit_ms"),
        F.min("lap").alias("first_stop_lap"))


def qualifying_times(qualifying: DataFrame) -> DataFrame:
    """Session times in milliseconds, the best of the three, and the rank of the best within the race.

    Missing or unreadable times (``\\N``, empty text) are NULL; a driver with
    no time ranks after every timed driver.
    """
    rows = qualifying.select(
        F.col("qualifyingId").alias("qualifying_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        clock_millis("q1").alias("q1_ms"), clock_millis("q2").alias("q2_ms"), clock_millis("q3").alias("q3_ms"))
    rows = rows.withColumn("best_ms", F.least("q1_ms", "q2_ms", "q3_ms"))
    race = Window.partitionBy("race_id").orderBy(F.col("best_ms").asc_nulls_last())
    return rows.withColumn("best_rank", F.rank().over(race))


def driver_race_pace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap pace per driver in each race, ranked within the race."""
    return driver_race_pace(read_table_file(spark, data_dir, "lap_times"))


def pit_stop_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit stops per driver in each race."""
    return pit_stop_summary(read_table_file(spark, data_dir, "pit_stops"))


def qualifying_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying session times in milliseconds and the rank of the best within the race."""
    return qualifying_times(read_table_file(spark, data_dir, "qualifying"))
