"""Stream sources: a message hub (any Structured Streaming format) or staged files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeshore.sources.schemas import MESSAGES


def read_messages(spark: SparkSession, fmt: str, options: dict | None = None) -> DataFrame:
    """Messages from a hub connector (e.g. ``kafka``); options such as the rate limit come from the caller."""
    return spark.readStream.format(fmt).options(**(options or {})).load()


def read_file_stream(spark: SparkSession, path: str, schema: StructType = MESSAGES, fmt: str = "parquet",
                     files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """A folder read as a stream, at most ``files_per_trigger`` files per micro-batch.

    ``glob`` picks one table of a shared folder by name, be it a single file or
    a folder of part files.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(f"{path}/{glob}" if glob else path)
