"""Row changes on a table snapshot: insert, merge (upsert), update, delete, audit.

Each operator maps one snapshot to the next as a DataFrame; the caller writes
the result to a new folder, never over the one being read. Keys match with
``=``, so a NULL key never matches anything.

Merges are written to survive a hot key: the target side is joined with a
left outer join (which adaptive execution can split when one key is huge), and
inserts are found by an anti join against the target's distinct keys, which
partial aggregation shrinks before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_rows(table: DataFrame, rows: list[tuple], columns: list[str] | None = None,
                ts_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Append literal rows given by position, cast to the table's types.

    ``columns`` names the positions (default: all table columns); table
    columns not named are NULL in the new rows. Values that do not read as the
    column type become NULL.
    """
    columns = columns or table.columns
    types = dict(table.dtypes)
    text = [tuple(None if v is None else str(v) for v in row) for row in rows]
    lit_df = table.sparkSession.createDataFrame(text, ", ".join(f"`{c}` string" for c in columns))
    typed = []
    for c in columns:
        kind = types[c]
        if kind == "timestamp":
            typed.append(F.try_to_timestamp(F.col(c), F.lit(ts_format)).alias(c))
        else:
            typed.append(F.col(c).try_cast(kind).alias(c))
    new = lit_df.select(*typed)
    new = new.select(*[(F.col(c) if c in columns else F.lit(None).cast(types[c])).alias(c)
                       for c in table.columns])
    return table.unionByName(new)


def _key_condition(keys: list[str], left: str = "t", right: str = "s") -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}") == F.col(f"{right}.{k}")
        cond = c if cond is None else cond & c
    return cond


def assert_unique_keys(source: DataFrame, keys: list[str]) -> None:
    """Raise if two source rows with non-NULL keys share a key."""
    dup = (source.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") > 1).limit(1).count())
    if dup:
        raise ValueError(f"several source rows share a key {keys}; the merge would be ambiguous")


def merge(target: DataFrame, source: DataFrame, keys: list[str],
          update: list[str] | dict[str, Callable[[], Column]] | None = None,
          insert: bool = True, check_unique: bool = False) -> DataFrame:
    """Update matched target rows and insert unmatched source rows.

    ``update`` is a list of columns that take the source value (a source NULL
    sets NULL), or a map from column to a function returning a Column over
    ``t.<col>`` and ``s.<col>``; by default every non-key column is replaced.
    A source row matching several target rows updates each of them. Source
    rows whose key is NULL or absent from the target are inserted, with target
    columns they lack set to NULL.
    """
    if check_unique:
        assert_unique_keys(source, keys)
    if update is None:
        update = [c for c in target.columns if c not in keys and c in source.columns]
    if isinstance(update, list):
        update = {c: (lambda c=c: F.col(f"s.{c}")) for c in update}
    s = source.withColumn("_present", F.lit(True))
    joined = target.alias("t").join(s.alias("s"), _key_condition(keys), "left")
    matched = F.col("s._present").isNotNull()
    out_cols = []
    for c in target.columns:
        if c in update:
            out_cols.append(F.when(matched, update[c]()).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out_cols.append(F.col(f"t.{c}").alias(c))
    updated = joined.select(*out_cols)
    if not insert:
        return updated
    target_keys = target.select(*keys).dropna().distinct()
    new = source.join(target_keys, keys, "left_anti") if keys else source
    types = dict(target.dtypes)
    new = new.select(*[(F.col(c).cast(types[c]) if c in source.columns else F.lit(None).cast(types[c])).alias(c)
                       for c in target.columns])
    return updated.unionByName(new)


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Replace whole matched rows by the source row, insert the rest (by column name)."""
    return merge(target, source, keys, [c for c in target.columns if c not in keys])


def update(df: DataFrame, assignments: dict[str, Column], where: Column | None = None) -> DataFrame:
    """Assign where the predicate is true (everywhere without one); expressions see the old row."""
    cond = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    return df.select(*[(F.when(cond, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
                       for c in df.columns])


def delete(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Remove rows where the predicate is true (all without one); an unknown predicate keeps the row."""
    if where is None:
        return df.limit(0)
    return df.filter(~F.coalesce(where, F.lit(False)))


def change_summary(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows inserted, updated, deleted and unchanged between two snapshots, paired by key.

    A pair is updated when any column differs, NULL counting as equal to NULL.
    All four kinds are always present.
    """
    cols = [c for c in before.columns if c not in keys]
    b = before.withColumn("_b", F.lit(True))
    a = after.withColumn("_a", F.lit(True))
    joined = b.alias("b").join(a.alias("a"), [F.col(f"b.{k}") == F.col(f"a.{k}") for k in keys], "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    kind = (F.when(F.col("b._b").isNull(), "inserted")
            .when(F.col("a._a").isNull(), "deleted")
            .when(same, "unchanged").otherwise("updated"))
    labels = ["inserted", "updated", "deleted", "unchanged"]
    counts = joined.select(kind.alias("k")).agg(
        *[F.count(F.when(F.col("k") == lab, 1)).alias(f"_c{i}") for i, lab in enumerate(labels)])
    pairs = ", ".join(f"'{lab}', _c{i}" for i, lab in enumerate(labels))
    return counts.selectExpr(f"stack(4, {pairs}) as (change, rows)")
