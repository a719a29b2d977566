"""Loading trip messages into a trip table: every message once, unusable ones set aside with the reason.

Each micro-batch fills two tables, and one entry in a log makes both parts count
together. A run that stops between the two writes leaves parts that no reader sees,
and the next run writes the batch again.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.columns import split_text, strip_brackets, typed_fields
from lakeshore.operators.relational import cached
from lakeshore.results import enter, newest
from lakeshore.sources.schemas import MESSAGE_FIELDS
from lakeshore.streaming.sinks import start_and_wait

NAMES = [name for name, _ in MESSAGE_FIELDS]
TYPES = ", ".join(f"{name} {kind}" for name, kind in MESSAGE_FIELDS)
LOADED = f"sequenceNumber long, enqueuedTime timestamp, {TYPES}"
SET_ASIDE = "sequenceNumber long, enqueuedTime timestamp, reason string, body binary"


def judge(messages: DataFrame) -> DataFrame:
    """Decode message bodies and add the first ``reason`` why one cannot be loaded, or NULL.

    ``no_body``; ``field_count`` if there are not exactly seventeen fields; ``unreadable`` if a time or number is neither
    the text ``null`` nor readable. The fields of such messages are NULL.
    """
    parts = split_text(strip_brackets(F.col("body").cast("string")), ",")
    rows = messages.select("sequenceNumber", "enqueuedTime", "body", parts.alias("_fields")).select(
        "*", *typed_fields("_fields", MESSAGE_FIELDS))

    def unreadable(place: int, name: str) -> Column:
        return F.col(name).isNull() & (F.get("_fields", F.lit(place)) != "null")

    bad = F.lit(False)
    for place, (name, kind) in enumerate(MESSAGE_FIELDS):
        if kind != "string":
            bad |= unreadable(place, name)
    reason = (F.when(F.col("body").isNull(), "no_body").when(F.size("_fields") != len(MESSAGE_FIELDS), "field_count")
              .when(bad, "unreadable"))
    judged = rows.withColumn("reason", reason)
    return judged.select("sequenceNumber", "enqueuedTime", "reason", "body",
                         *[F.when(F.col("reason").isNull(), F.col(n)).alias(n) for n in NAMES])


def finished_part(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame:
    """Rows of ``part`` from the newest finished attempt at each micro-batch."""
    if newest(spark, f"{root}/finished") is None:
        return spark.createDataFrame([], schema)
    entry = spark.read.parquet(f"{root}/finished").select(
        *[F.regexp_extract("path", f"{c}=(\\d+)", 1).cast("long").alias(c) for c in ("batch", "attempt")])
    counted = entry.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    rows = spark.read.schema(f"{schema}, batch long, attempt long").parquet(f"{root}/{part}")
    return rows.join(counted, ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def loaded_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trip table that the stream fills."""
    return finished_part(spark, root, "trips", LOADED)


def set_aside(spark: SparkSession, root: str) -> DataFrame:
    """Messages that could not be loaded, with reason and body."""
    return finished_part(spark, root, "set_aside", SET_ASIDE)


def load_trips(messages: DataFrame, work: str, trigger: dict | None = None) -> DataFrame:
    """Take in all new messages of a stream and return one row for every message so far.

    Messages with a known sequence number are copies and are left out, however late they come: the stream keeps
    the numbers seen in its state. For a log that never ends, choose a state store on disk
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    spark, root = messages.sparkSession, f"{work}/load"

    def publish(batch: DataFrame, batch_id: int) -> None:
        attempt = f"batch={batch_id}/attempt={time.time_ns()}"
        with cached(batch) as rows:
            rows.filter("reason is null").select("sequenceNumber", "enqueuedTime", *NAMES).write.parquet(
                f"{root}/trips/{attempt}")
            rows.filter("reason is not null").select("sequenceNumber", "enqueuedTime", "reason", "body").write.parquet(
                f"{root}/set_aside/{attempt}")
        enter(batch.sparkSession, f"{root}/finished", attempt)

    writer = judge(messages.dropDuplicates(["sequenceNumber"])).writeStream.option("checkpointLocation", f"{work}/checkpoint")
    start_and_wait(writer.foreachBatch(publish), trigger)
    columns = ["sequenceNumber", "enqueuedTime", "reason", *NAMES]
    loaded = loaded_trips(spark, root).withColumn("reason", F.lit(None).cast("string"))
    return loaded.unionByName(set_aside(spark, root).drop("body"), allowMissingColumns=True).select(columns)
