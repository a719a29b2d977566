"""Rebuild of the racing lake from dated deliveries.

The first delivery brings every feed. Each later one brings the results of some races
and takes the place of what is stored for these races alone. Every load adds a folder
and no load changes another, so a load may stop or be done again without harm:
of each race, the rows of its newest finished load count.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.catalog import register_table, reset_zone
from lakeshore.plans.ingest import conform_feed
from lakeshore.plans.racing import constructor_standings, driver_standings, processed_parts, result_rows
from lakeshore.results import enter
from lakeshore.session import new_work_dir
from lakeshore.sources.feeds import FEEDS, delivery_paths, read_feed

PROCESSED, PRESENTATION = "racing_processed", "racing_presentation"
WHOLE_FEEDS = ("races", "circuits", "constructors", "drivers")


def load_results(spark: SparkSession, path: str, file_date: str, lake: str, zone: str = PROCESSED,
                 fmt: str | None = None) -> DataFrame:
    """Add one delivery of results to the lake and let the ``results`` view show the newest load of each race."""
    spec, folder = FEEDS["results"], f"{lake}/results"
    target = f"{folder}/load={time.time_ns()}"
    conform_feed(read_feed(spark, spec, path, fmt), spec, "raw_zone", file_date).write.parquet(target)
    enter(spark, f"{lake}/finished", target)
    finished = spark.read.parquet(f"{lake}/finished").select("path").collect()
    loads = ", ".join(row.path.rsplit("=", 1)[1] for row in finished)
    register_table(spark, f"{zone}.result_loads", folder)
    columns = ", ".join(f"r.{c}" for c in spark.table(f"{zone}.result_loads").columns if c != "load")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {zone}.results AS
        SELECT {columns} FROM {zone}.result_loads r
        JOIN (SELECT race_id, max(load) AS load FROM {zone}.result_loads WHERE load IN ({loads}) GROUP BY race_id) newest
          ON r.race_id <=> newest.race_id AND r.load = newest.load""")
    return spark.table(f"{zone}.results")


def present(spark: SparkSession, lake: str, processed: str = PROCESSED, presentation: str = PRESENTATION) -> None:
    """Bring the race results and both standings up to date with the processed zone."""
    version = f"{lake}/presentation/{time.time_ns()}"

    def publish(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{version}/{name}")
        return register_table(spark, f"{presentation}.{name}", f"{version}/{name}")

    rows = publish("race_results", result_rows(processed_parts(spark, processed)))
    publish("driver_standings", driver_standings(rows))
    publish("constructor_standings", constructor_standings(rows))


def load_deliveries(spark: SparkSession, raw_dir: str, file_dates: list[str], lake: str | None = None,
                    processed: str = PROCESSED, presentation: str = PRESENTATION, fmt: str | None = None) -> DataFrame:
    """Empty both zones, load the deliveries in the order of their dates, and return the processed results.

    A delivery lies in the folder of ``raw_dir`` named after its date. The first one has all feeds. The
    presentation tables are brought up to date after each.
    """
    lake = lake or new_work_dir(spark, "racing_lake")
    for zone in (processed, presentation):
        reset_zone(spark, zone, f"{lake}/zones/{zone}", protected=[raw_dir])
    for i, file_date in enumerate(sorted(file_dates)):
        paths = delivery_paths(raw_dir, file_date)
        for feed in WHOLE_FEEDS if i == 0 else ():
            rows = conform_feed(read_feed(spark, FEEDS[feed], paths[feed], fmt), FEEDS[feed], "raw_zone", file_date)
            rows.write.parquet(f"{lake}/{feed}")
            register_table(spark, f"{processed}.{feed}", f"{lake}/{feed}")
        load_results(spark, paths["results"], file_date, lake, processed, fmt)
        present(spark, lake, processed, presentation)
    return spark.table(f"{processed}.results").select(
        "result_id", "race_id", "driver_id", "constructor_id", "position", "points", "file_date")
