"""Results that later runs find and reuse.

Every result gets a new folder and is entered in a log once it is complete.
Readers take the newest entry, so they never see half a result, a run that
stopped halfway leaves nothing behind that counts, and nothing is replaced
while somebody reads it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def enter(spark: SparkSession, log: str, path: str) -> None:
    """Enter a complete result in a log folder."""
    entry = spark.range(0, 1, 1, 1).select(F.lit(path).alias("path"), F.lit(time.time_ns()).alias("finished"))
    entry.write.mode("append").parquet(log)


def newest(spark: SparkSession, log: str) -> str | None:
    """Path of the result entered last, or None if there is none."""
    try:
        entries = spark.read.schema("path string, finished long").parquet(log)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return entries.agg(F.max_by("path", "finished")).first()[0]


def write_new(spark: SparkSession, folder: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new folder inside ``folder``, enter it as the newest result and return its path."""
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    write(path)
    enter(spark, f"{folder}/log", path)
    return path


def saved(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest result that ``write_new`` completed in ``folder``."""
    return newest(spark, f"{folder}/log")


def reuse(spark: SparkSession, folder: str, write: Callable[[str], object]) -> str:
    """Path of the newest complete result in ``folder``; ``write`` makes one only if there is none."""
    return saved(spark, folder) or write_new(spark, folder, write)
