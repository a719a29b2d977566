"""File and catalog readers.

Schemas are passed in wherever the landing format allows it, so no read runs an
extra inference job over the data. Inference stays available for the ad hoc
loads that ask for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeshore.session import table_path


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, header: bool = True,
             infer: bool = False, **options) -> DataFrame:
    """CSV files (one file, a folder or a wildcard).

    With a schema, fields bind by position and an unreadable field becomes NULL
    while the rest of its row survives. Without one, every column is a string
    unless ``infer`` asks Spark to sample the types.
    """
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.options(**options).csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None, multiline: bool = False,
              **options) -> DataFrame:
    """JSON lines, or multi-line JSON documents (one array or object per file)."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**options).json(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A Parquet file or folder, with partition discovery."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name."""
    return spark.table(name)


def read_table_file(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` inside a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
