"""Stream sinks that keep results queryable and survive restarts.

* ``append``: the exactly-once file sink (its own commit log beside the data).
* ``complete``: every micro-batch writes the full result to a folder of its
  own, then the live table is switched to it in one catalog update, so a
  reader sees one whole batch's result, never a mix.
* ``update``: every micro-batch writes its changed rows under its batch id;
  the current result is the latest row per key.

Each attempt at a micro-batch writes a new ``attempt=<time>`` folder, so a
batch replayed after a failure never deletes what an earlier attempt wrote;
readers take the newest attempt.

Every query runs with an ``availableNow`` trigger by default: it processes
what has arrived, in as many micro-batches as the source limits ask for, and
stops. The checkpoint makes the next run continue where this one ended.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.results import enter, newest


def start_and_wait(writer, trigger: dict | None):
    """Run a stream until it has caught up (or as ``trigger`` says); its failure is raised here."""
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_append(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
               partition_by: list[str] | None = None) -> str:
    """Append rows to a Parquet folder exactly once."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    start_and_wait(writer, trigger)
    return path


def run_append_table(stream: DataFrame, table: str, path: str, checkpoint: str,
                     trigger: dict | None = None) -> str:
    """Append rows to a catalog table (stored at ``path``) exactly once."""
    writer = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .option("path", path).format("parquet"))
    query = writer.trigger(**(trigger or {"availableNow": True})).toTable(table)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return table


def switch_table(spark: SparkSession, table: str, location: str) -> None:
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.catalog.createTable(table, path=location, source="parquet")


def run_complete(stream: DataFrame, root: str, checkpoint: str, table: str | None = None,
                 trigger: dict | None = None) -> str:
    """Keep the complete result: one folder per micro-batch, the live table switched to the newest.

    A run that finds nothing new, or whose catalog has lost the table, still
    leaves the table at the newest result. Returns ``root``.
    """
    log = f"{root}-log"

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{root}/epoch={batch_id:012d}/attempt={time.time_ns()}"
        batch.write.parquet(folder)
        enter(batch.sparkSession, log, folder)
        if table:
            switch_table(batch.sparkSession, table, folder)

    start_and_wait(stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(publish), trigger)
    folder = newest(stream.sparkSession, log)
    if table and folder:
        switch_table(stream.sparkSession, table, folder)
    return root


def latest_complete(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete result written by ``run_complete`` (empty folders never count)."""
    epochs = spark.read.parquet(root)
    newest = epochs.agg(F.max(F.struct("epoch", "attempt"))).first()[0]
    return (epochs.filter((F.col("epoch") == newest["epoch"]) & (F.col("attempt") == newest["attempt"]))
            .drop("epoch", "attempt"))


def run_update(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> str:
    """Keep every micro-batch's updated rows under its batch id."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{root}/batch={batch_id:012d}/attempt={time.time_ns()}")

    start_and_wait(stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(publish), trigger)
    return root


def current_from_updates(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The current result of an update-mode changelog: the latest row per key (NULL keys included).

    What was merged before is kept beside the changelog, so only changes since then are read. If
    there are any, the merged result is written anew.
    """
    merged = newest(spark, f"{root}-merged/log")
    log = spark.read.parquet(root)
    if merged:
        log = log.filter(F.col("batch") > int(merged.rsplit("-", 1)[1]))
    last = log.agg(F.max("batch")).first()[0]
    if last is not None:
        rows = log.unionByName(spark.read.parquet(merged)) if merged else log
        values = [c for c in rows.columns if c not in keys]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct("batch", "attempt")).alias("_v"))
        merged = f"{root}-merged/{time.time_ns()}-{last}"
        latest.select(*keys, "_v.*").write.parquet(merged)
        enter(spark, f"{root}-merged/log", merged)
    return spark.read.parquet(merged).drop("batch", "attempt")
