"""Profiles of delivered tables: rows, missing values and distinct values of every column.

Distinct values are counted in sketches. Profiles of several deliveries can be
merged without reading the deliveries again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from lakeshore.session import new_work_dir
from lakeshore.sources.files import read_table_file

FEEDS = ("circuits", "constructors", "drivers", "races", "results", "lap_times", "pit_stops", "qualifying", "taxi_zones",
         "trips", "trip_messages", "invoice_lines")
# A sketch of 2**14 places is off by less than 1 % two times out of three.
SKETCH_SIZE = 14


def value_hash(field: StructField) -> Column:
    """A number that stands for the whole value; nested values go by their JSON text, as hashes skip NULL parts."""
    column = F.col(f"`{field.name}`")
    nested = isinstance(field.dataType, (StructType, ArrayType, MapType))
    return F.when(column.isNotNull(), F.xxhash64(F.to_json(column) if nested else column))


def profile(table: DataFrame, name: str, missing: str = "\\N") -> DataFrame:
    """One row per column, from one pass over the table: ``rows``, ``nulls``, ``missing_text`` and a ``sketch`` of its values."""
    parts = []
    for i, field in enumerate(table.schema.fields):
        column = F.col(f"`{field.name}`")
        marked = F.count(F.when(column == missing, 1)) if isinstance(field.dataType, StringType) else F.lit(0).cast("long")
        parts += [F.count(column).alias(f"known{i}"), marked.alias(f"missing{i}"),
                  F.hll_sketch_agg(value_hash(field), F.lit(SKETCH_SIZE)).alias(f"sketch{i}")]
    totals = table.agg(F.count(F.lit(1)).alias("rows"), *parts)
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.col("rows"),
                 (F.col("rows") - F.col(f"known{i}")).alias("nulls"), F.col(f"missing{i}").alias("missing_text"),
                 F.col(f"sketch{i}").alias("sketch")) for i, field in enumerate(table.schema.fields)])))


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """One profile of all deliveries of each table."""
    return profiles.groupBy("table_name", "column_name").agg(
        *[F.sum(c).alias(c) for c in ("rows", "nulls", "missing_text")], F.hll_union_agg("sketch").alias("sketch"))


def report(profiles: DataFrame) -> DataFrame:
    """Profiles with the estimated number of distinct values in place of the sketch."""
    return profiles.withColumn("distinct_values", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0))).drop("sketch")


def feed_profile_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Profile every column of the racing, taxi and shop feeds; the profiles are kept for merging with later ones."""
    out = out or new_work_dir(spark, "profiles")
    tables = [profile(read_table_file(spark, data_dir, name), name) for name in FEEDS]
    reduce(DataFrame.unionByName, tables).write.parquet(out)
    return report(spark.read.parquet(out))
