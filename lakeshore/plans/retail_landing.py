"""Loading the shop's landing files, CSV and JSON lines, into one typed line table without changing a value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.catalog import create_zone, register_table
from lakeshore.functions.columns import add_row_id
from lakeshore.plans.retail import invoice_time
from lakeshore.results import write_new
from lakeshore.session import work_root, zone_location
from lakeshore.sources.files import read_csv, read_json
from lakeshore.sources.schemas import INVOICE_LINES

# A quote inside a field is doubled, a backslash is a character like any other, blanks and line breaks belong to
# the field. A field without quotes and characters is NULL, an empty one in quotes is empty text.
CSV_FORMAT = {"quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}
NULL_FIELD = "\x00"


def load_lines(spark: SparkSession, csv: str, json: str, table: str = "landed_lines", out: str | None = None) -> DataFrame:
    """Replace the line table ``retail.<table>`` by the lines of both folders.

    Adds a unique ``line_id``, ``invoice_time`` (UTC, NULL if unreadable) and ``source_format``. A file whose values do
    not have the declared types stops the load, and the table stays as it was. CSV files are read whole, one per task,
    as their fields may hold line breaks; deliver them in moderate sizes.
    """
    strict = {"mode": "FAILFAST"}
    from_csv = read_csv(spark, csv, INVOICE_LINES, multiLine=True, enforceSchema=False, nullValue=NULL_FIELD, emptyValue="",
                        **CSV_FORMAT, **strict)
    lines = from_csv.withColumn("source_format", F.lit("csv")).unionByName(
        read_json(spark, json, INVOICE_LINES, **strict).withColumn("source_format", F.lit("json")))
    ready = add_row_id(lines, "line_id").select("line_id", *INVOICE_LINES.names, invoice_time().alias("invoice_time"),
                                                "source_format")
    path = write_new(spark, out or f"{work_root(spark)}/{table}", ready.write.parquet)
    create_zone(spark, "retail", zone_location(spark, "retail"))
    return register_table(spark, f"retail.{table}", path)
