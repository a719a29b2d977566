"""Batch writers.

Partitioned writes first range-partition on the partition columns plus a
spreading key, so one hot partition value is written by several tasks while a
small value stays in one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_path(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> str:
    """Write a folder of files; ``mode`` may ask to replace or append to an existing one."""
    df.write.mode(mode).format(fmt).save(path)
    return path


def spread_for_partitions(df: DataFrame, partition_by: list[str], spread_by: list[str] | None = None,
                          num_partitions: int | None = None) -> DataFrame:
    """Range-partition on the partition columns and a spreading key.

    Range bounds split a value that holds many rows over several tasks, which a
    hash repartition on the partition column alone would put in one task.
    """
    spread = spread_by or []
    if not spread:
        spread = [c for c in df.columns if c not in partition_by][:1]
    cols = [F.col(c) for c in partition_by + spread]
    # Without a fixed count, adaptive execution sizes the ranges from the data.
    return df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "errorifexists",
                      spread_by: list[str] | None = None) -> str:
    """One directory per partition value."""
    spread_for_partitions(df, partition_by, spread_by).write.mode(mode).partitionBy(*partition_by).parquet(path)
    return path


def write_table(df: DataFrame, name: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """A managed catalog table; ``overwrite`` replaces it whole, the default fails if it exists."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return name


def append(df: DataFrame, target: str, is_table: bool = False, partition_by: list[str] | None = None) -> str:
    """Add a batch to a catalog table or a (partitioned) folder."""
    if is_table:
        df.write.mode("append").insertInto(target)
        return target
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target
