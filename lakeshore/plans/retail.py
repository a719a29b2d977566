"""Online-shop invoice lines: loads by country, appends, upserts and customer counts.

Country is skewed (one country holds most lines), so partitioned writes
range-partition on (Country, spreading key): the big country is written by
several tasks, each small country by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.catalog import create_zone, register_table
from lakeshore.operators.changes import merge, upsert
from lakeshore.results import reuse
from lakeshore.session import new_work_dir, zone_location
from lakeshore.sinks.writers import spread_for_partitions
from lakeshore.sources.files import read_table_file

INVOICE_DATE_FORMAT = "M/d/yyyy H:mm"
KEYS = ["InvoiceNo", "StockCode"]
COUNT_KEYS = ["Country", "CustomerID"]


def invoice_time(col: str = "InvoiceDate"):
    """The invoice date text (``M/d/yyyy H:mm``) read as a timestamp; unreadable gives NULL."""
    return F.try_to_timestamp(F.col(col), F.lit(INVOICE_DATE_FORMAT))


def write_by_country(df: DataFrame, path: str, mode: str = "errorifexists", spread: str = "InvoiceNo") -> str:
    """Write lines or counts partitioned by Country, a large country spread over several tasks."""
    spread_for_partitions(df, ["Country"], [spread]).write.mode(mode).partitionBy("Country").parquet(path)
    return path


def customer_counts(lines: DataFrame) -> DataFrame:
    """Invoice lines (not invoices) per (customer, country); a NULL customer is one group per country."""
    return lines.groupBy("CustomerID", "Country").agg(F.count(F.lit(1)).alias("total_orders"))


def customer_counts_job(spark: SparkSession, data_dir: str, table: str = "customer_counts") -> DataFrame:
    """Write the counts partitioned by Country, replacing them, and register the folder as a table."""
    create_zone(spark, "retail", zone_location(spark, "retail"))
    path = f"{zone_location(spark, 'retail')}/{table}_files"
    counts = customer_counts(read_table_file(spark, data_dir, "invoice_lines"))
    write_by_country(counts, path, mode="overwrite", spread="CustomerID")
    register_table(spark, f"retail.{table}", path)
    return spark.table(f"retail.{table}").select("CustomerID", "Country", "total_orders")


def add_counts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold batch counts into stored counts by adding them; unmatched batch rows are inserted.

    Keys match by equality, so a NULL customer never matches and a replayed
    batch is counted again.
    """
    return merge(stored, batch, COUNT_KEYS,
                 {"total_orders": lambda: F.col("t.total_orders") + F.col("s.total_orders")})


def customer_counts_merge(lines: DataFrame, cutoff: str = "2018-12-01 00:00:00") -> DataFrame:
    """Counts of lines before the cutoff with the counts of lines from the cutoff on folded in.

    Lines whose date cannot be read are in neither part.
    """
    at = invoice_time()
    cut = F.lit(cutoff).cast("timestamp")
    stored = customer_counts(lines.filter(at < cut))
    batch = customer_counts(lines.filter(at >= cut))
    return add_counts(stored, batch)


def customer_counts_merge_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Counts before 2018-12-01 with the later lines' counts added; written by Country."""
    path = out or new_work_dir(spark, "customer_counts_merged")
    merged = customer_counts_merge(read_table_file(spark, data_dir, "invoice_lines"))
    write_by_country(merged, path, mode="errorifexists", spread="CustomerID")
    return spark.read.parquet(path).select("CustomerID", "Country", "total_orders")


def upsert_lines(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace whole lines matched on (invoice, stock code) by the batch line; insert the rest."""
    return upsert(target, batch.select(*target.columns), KEYS)


def upsert_lines_job(spark: SparkSession, target: DataFrame, batch: DataFrame, out: str | None = None) -> DataFrame:
    """Write the upserted line table by Country folders to a new location."""
    path = out or new_work_dir(spark, "invoice_lines_upserted")
    write_by_country(upsert_lines(target, batch), path, mode="errorifexists")
    return spark.read.parquet(path).select(*target.columns)


def retail_incremental(spark: SparkSession, initial: DataFrame, appended: DataFrame, corrections: DataFrame,
                       new_batch: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Whole incremental job, each stage starting from what the one before it wrote.

    1. load the initial lines by country; 2. append a batch; 3. upsert
    corrections by (invoice, stock code) into a new version; 4. build customer
    counts; 5. fold in the counts of a new batch. Returns the final counts.
    Run again with the same ``work_dir``, it goes on after the last finished
    stage.
    """
    work = work_dir or new_work_dir(spark, "retail")
    count_columns = ["CustomerID", "Country", "total_orders"]

    def load(path: str) -> None:
        write_by_country(initial, path, mode="errorifexists")
        appended.select(*initial.columns).write.mode("append").partitionBy("Country").parquet(path)

    def correct(path: str) -> None:
        lines = spark.read.parquet(loaded).select(*initial.columns)
        write_by_country(upsert_lines(lines, corrections), path, mode="errorifexists")

    def count(path: str) -> None:
        write_by_country(customer_counts(spark.read.parquet(corrected)), path, mode="errorifexists",
                         spread="CustomerID")

    def fold_in(path: str) -> None:
        stored = spark.read.parquet(counted).select(*count_columns)
        write_by_country(add_counts(stored, customer_counts(new_batch)), path, mode="errorifexists",
                         spread="CustomerID")

    loaded = reuse(spark, f"{work}/lines", load)
    corrected = reuse(spark, f"{work}/corrected", correct)
    counted = reuse(spark, f"{work}/counts", count)
    return spark.read.parquet(reuse(spark, f"{work}/all_counts", fold_in)).select(*count_columns)
