"""Trips that were uploaded more than once: keep one row of each and set the others aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.trip_changes import MATCH_KEYS
from lakeshore.session import new_work_dir
from lakeshore.sources.files import read_table_file


def uploads(trips: DataFrame) -> DataFrame:
    """Each trip row with ``kept_as``, the smallest id among the uploads of its trip, and the number of ``uploads``.

    A NULL in the match key equals nothing, so such rows stand alone. Only keys are summed up, and
    only those of repeated trips are joined back: few, however many rows the table has.
    """
    keys = trips.dropna(subset=MATCH_KEYS).groupBy(*MATCH_KEYS)
    repeated = keys.agg(F.min("tripID").alias("kept_as"), F.count(F.lit(1)).alias("uploads")).filter("uploads > 1")
    return trips.join(repeated, MATCH_KEYS, "left").select(
        *trips.columns, F.coalesce("kept_as", "tripID").alias("kept_as"), F.coalesce("uploads", F.lit(1)).alias("uploads"))


def deduplicate(trips: DataFrame, out: str) -> DataFrame:
    """Write the rows that stay to ``<out>/trips`` and the others, with the id that stays, to ``<out>/removed``."""
    spark = trips.sparkSession
    marked = uploads(trips)
    marked.filter("tripID != kept_as").drop("uploads").write.parquet(f"{out}/removed")
    marked.filter("tripID = kept_as").drop("kept_as").write.parquet(f"{out}/trips")
    return spark.read.parquet(f"{out}/trips")


def deduplicate_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Remove repeated uploads from the trip table."""
    return deduplicate(read_table_file(spark, data_dir, "trips"), out or new_work_dir(spark, "trips_deduplicated"))
