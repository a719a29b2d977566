"""Steps shared by the corpus operators: stored results, row numbers and connected groups."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from types import ModuleType
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.relational import free_name
from lakeshore.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
# Rows that travel to a Python worker at once; whole texts are much larger than the rows that Spark's default is made for.
BATCH = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder in the shared work area and read it back.

    Later steps then start from files that every node can read, so a lost
    executor costs no more than its own tasks.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send at most ``BATCH`` rows to Python workers at once in the jobs that start here; the session's own limit comes back."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(name))
    if 0 < before <= BATCH:
        yield
        return
    spark.conf.set(name, BATCH)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def worker_state(key: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, kept for later tasks that the same Python worker runs."""
    state = vars(sys.modules.setdefault("lakeshore_worker_state", ModuleType("lakeshore_worker_state")))
    if key not in state:
        state[key] = make()
    return state[key]


def sieve(hashes: DataFrame, column: str, most_bits: int = 1 << 28) -> Callable[[np.ndarray], np.ndarray]:
    """A test that all given 64-bit hashes pass and that few others do, to drop rows before a join shuffles them.

    It has one bit for each remainder of a hash, 16 to 32 times as many as hashes. With more than
    ``most_bits`` it would not fit every task; then more others pass, which the join still drops.
    """
    size = min(most_bits, max(1 << 15, 1 << (16 * hashes.count()).bit_length()))
    place = F.col(column).bitwiseAND(F.lit(size - 1))
    parts = hashes.groupBy(F.shiftright(place, 15).alias("part")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
    bits = np.zeros((size >> 15, 1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    bits = bits.reshape(-1)

    def passes(values: np.ndarray) -> np.ndarray:
        at = values & (size - 1)
        return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    return passes


def crc_split(key: Column, parts: int, part: int) -> Column:
    """Whether crc32 of the key's text leaves remainder ``part``; a NULL key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts == part


def number_rows(df: DataFrame, group: str, order: list[str], name: str, rows_per_bucket: int = 200_000) -> DataFrame:
    """Number the rows of each group from 0 without a gap, however large a group is.

    The rows of a group are dealt over hash buckets of about ``rows_per_bucket``
    rows. Each bucket is numbered on its own and starts where the buckets
    before it end. Rows that tie on every column of ``order`` get different
    numbers in any order. A column named ``name`` is replaced, all others stay.
    """
    buckets = max(16, -(-df.count() // rows_per_bucket))
    # The group is part of the hash: small groups then spread over all buckets' tasks.
    bucket, local, of, at, start = (free_name(df, n) for n in ("_bucket", "_local", "_group", "_at", "_start"))
    dealt = df.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    sizes = dealt.groupBy(F.col(group).alias(of), F.col(bucket).alias(at)).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy(of).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(of, at, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(start))
    numbered = dealt.withColumn(local, F.row_number().over(Window.partitionBy(group, bucket).orderBy(*order)))
    return (numbered.join(starts, F.col(group).eqNullSafe(F.col(of)) & (F.col(bucket) == F.col(at)))
            .withColumn(name, F.col(start) + F.col(local) - 1).drop(bucket, local, of, at, start))


def connected(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id, for links given as columns ``a`` and ``b``.

    Alternates two steps until each id is linked with its group's smallest id alone:
    each id passes its smallest neighbour to its larger neighbours, then to its smaller
    ones. Only links are shuffled, never a whole group, and ids without a link are left
    out. Returns ``id`` and ``root``.

    The smallest neighbours are stored before they are joined. Spark then knows their
    size, and can split an id with very many links over several tasks.
    """
    current = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "links")
    while True:
        both = current.union(current.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), F.count("b").alias("links")), "least")
        if not least.agg(F.bool_or(F.expr("m < a and links > 1"))).first()[0]:
            return current.select(F.col("a").alias("id"), F.col("b").alias("root"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.filter("a != b").distinct(), "links")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                              .alias("a"), F.col("m").alias("b"))
        current = stored(small.filter("a != b").distinct(), "links")
