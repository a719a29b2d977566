"""Joins, aggregates, ranks and top-k, written for skewed keys at scale."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import ensure_checkpoint_dir

# Largest number of rows and bytes a side may have to be copied to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: the length of texts, 8 for a number, the JSON text of nested values."""
    sizes = [F.lit(0)]
    for field in df.schema.fields:
        c, kind = F.col(f"`{field.name}`"), field.dataType.typeName()
        if kind in ("array", "map", "struct"):
            c = F.to_json(F.struct(c))
        sizes.append(F.coalesce(F.octet_length(c), F.lit(0)) if kind in ("string", "binary", "array", "map", "struct")
                     else F.lit(8))
    return sum(sizes[1:], sizes[0])


def fits(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when the frame has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Every task adds up its own rows; only these totals meet in one task.
    """
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes(df).cast("long")), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a side for broadcast only if its rows and bytes are proven below the bounds.

    Above the bound the frame is returned unmarked, so the join falls back to a
    shuffle join (and to AQE's own size-based choice).
    """
    return F.broadcast(df) if fits(df, max_rows) else df


def join(left: DataFrame, right: DataFrame, on, how: str = "inner", strategy: str = "auto",
         max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join with a chosen strategy.

    ``auto`` lets Catalyst and AQE pick from measured sizes; ``broadcast``
    copies the right side to every executor if its size is proven small, else
    shuffles; ``merge`` forces a sort-merge (shuffle) join.
    """
    if strategy == "broadcast":
        right = broadcast_if_small(right, max_broadcast_rows)
    elif strategy == "merge":
        right = right.hint("merge")
    elif strategy != "auto":
        raise ValueError(f"unknown join strategy {strategy!r}")
    return left.join(right, on, how)


def keep_members(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Rows whose key is in ``members`` (a left semi join; no duplicates added). NULL is a key like any other."""
    members = members.select(F.col(key).alias("_member"))
    return df.join(members, df[key].eqNullSafe(members["_member"]), "left_semi")


def count_rows(df: DataFrame, where: Column | None = None, name: str = "rows") -> DataFrame:
    """One row: the number of rows, optionally under a predicate."""
    if where is None:
        return df.agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.when(where, 1)).alias(name))


def summarize(df: DataFrame, column: str, suffix: str | None = None) -> DataFrame:
    """Global min, max, mean, mean rounded half away from zero, and sum of one column.

    Columns are ``min_<suffix>``, ``max_<suffix>``, ``avg_<suffix>``, ``rounded_avg`` and
    ``sum_<suffix>``; the suffix defaults to the column name. NULLs are ignored.
    """
    c, s = F.col(column), suffix or column
    return df.agg(F.min(c).alias(f"min_{s}"), F.max(c).alias(f"max_{s}"), F.avg(c).alias(f"avg_{s}"),
                  F.round(F.avg(c), 0).alias("rounded_avg"), F.sum(c).alias(f"sum_{s}"))


def frequency(df: DataFrame, keys: list[str], name: str = "count", descending: bool = True) -> DataFrame:
    """Rows per key tuple, NULL being a group; ordered by count."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.col(name).desc() if descending else F.col(name).asc())


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct tuples of the listed columns."""
    return df.select(*cols).distinct()


def representatives(df: DataFrame, key: str, order_by: str, cols: list[str], n: int | None = 10) -> DataFrame:
    """One row per key value: the row with the smallest ``order_by``.

    ``min_by`` aggregates partially on each executor, so a hot key costs no
    more than a cold one. With ``n``, only the ``n`` smallest non-NULL keys.
    """
    picked = (df.filter(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order_by)).alias("_row"))
              .select(key, "_row.*"))
    if n is not None:
        picked = picked.orderBy(key).limit(n)
    return picked


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank", partition_by: list[str] = (),
              num_partitions: int | None = None) -> DataFrame:
    """SQL ``rank()`` (ties share a rank and leave a gap) without one-partition windows.

    Rows are range-partitioned on (partition keys, order), so equal keys land
    in one partition and partitions follow the order. Each partition ranks its
    own rows; a small table of per-partition counts gives each partition's
    offset inside its group. Nothing is gathered into one task.

    The range assignment is checkpointed to the shared checkpoint folder, so
    both branches see one assignment even if a stage is recomputed (range
    bounds come from a sample and could differ between two computations).

    A column named ``name`` is replaced, all others stay.
    """
    spark = df.sparkSession
    keys = [F.col(c) for c in partition_by]
    ensure_checkpoint_dir(spark)
    # Without a fixed count, adaptive execution merges small ranges, so a small input does not
    # become thousands of near-empty partitions on a large cluster.
    ranged = df.repartitionByRange(num_partitions, *keys, *order) if num_partitions else \
        df.repartitionByRange(*keys, *order)
    pid, inside, rows, off = (free_name(df, n) for n in ("_pid", "_local", "_n", "_off"))
    ranged = ranged.withColumn(pid, F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn(inside, F.rank().over(Window.partitionBy(pid, *partition_by).orderBy(*order)))
    counts = ranged.groupBy(pid, *partition_by).agg(F.count(F.lit(1)).alias(rows))
    before = Window.partitionBy(*partition_by).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    names = {c: free_name(df, f"_of_{c}") for c in (pid, *partition_by)}
    offsets = counts.select(*[F.col(c).alias(n) for c, n in names.items()],
                            F.coalesce(F.sum(rows).over(before), F.lit(0)).alias(off))
    if not partition_by:
        # One row per range partition: its size is bounded by the partition count.
        offsets = F.broadcast(offsets)
    # NULL partition keys are a group of their own, as in a window.
    joined = local.join(offsets, [F.col(c).eqNullSafe(F.col(n)) for c, n in names.items()], "inner")
    return joined.withColumn(name, (F.col(inside) + F.col(off)).cast("int")).drop(pid, inside, off, *names.values())


def sort_rows(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Total order on the keys (a distributed range sort)."""
    return df.orderBy(*keys)


def head(df: DataFrame, n: int, order_by: list[Column] | None = None) -> DataFrame:
    """``n`` rows; ordered first when ``order_by`` is given, for repeatable picks."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_k(df: DataFrame, by: Column, k: int, tiebreak: list[Column]) -> DataFrame:
    """The ``k`` rows largest in ``by`` (NULLs last), ties broken by ``tiebreak``.

    Spark runs this as a per-partition top-k and one merge of k rows per
    partition, never a full sort.
    """
    return df.orderBy(by.desc_nulls_last(), *tiebreak).limit(k)


def top_groups(df: DataFrame, key: str, value: str, k: int = 10, name: str = "total") -> DataFrame:
    """The ``k`` keys with the largest summed value; ties go to the smaller key."""
    sums = df.groupBy(key).agg(F.sum(value).alias(name))
    return top_k(sums, F.col(name), k, [F.col(key).asc()])


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a frame for several actions and always release it afterwards.

    The cache is filled by the first action; if an executor is lost, Spark
    recomputes the lost blocks from the frame's plan.
    """
    frame = df.cache()
    try:
        yield frame
    finally:
        frame.unpersist()
