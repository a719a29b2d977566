"""Shaping and cleaning operators: projection, lineage, casts, filters, repairs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, keep: list | None = None, rename: dict | None = None,
            drop: list | None = None) -> DataFrame:
    """Keep, rename and drop columns in one projection.

    ``keep`` may hold names or aliased Columns. Renames and drops of absent
    names are ignored.
    """
    if keep is not None:
        df = df.select(*keep)
    if rename:
        df = df.withColumnsRenamed({k: v for k, v in rename.items() if k in df.columns})
    if drop:
        df = df.drop(*[c for c in drop if c in df.columns])
    return df


def add_lineage(df: DataFrame, data_source: str | None, file_date: str | None = None) -> DataFrame:
    """Constant ``data_source`` and ``file_date`` text columns (either may be NULL)."""
    return df.withColumns({
        "data_source": F.lit(data_source).cast("string"),
        "file_date": F.lit(file_date).cast("string"),
    })


def stamp(df: DataFrame, name: str = "ingestion_date", at: _dt.datetime | None = None) -> DataFrame:
    """Stamp every row with one load time: ``at`` if given, else the query's start time."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, value)


def cast_columns(df: DataFrame, types: dict[str, str], ts_format: str | None = None) -> DataFrame:
    """Cast columns by name; malformed values become NULL instead of failing."""
    out = {}
    for name, kind in types.items():
        if kind == "timestamp" and ts_format:
            out[name] = F.try_to_timestamp(F.col(name), F.lit(ts_format))
        else:
            out[name] = F.col(name).try_cast(kind)
    return df.withColumns(out)


def where_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value``, reading text columns as ``value``'s type."""
    kind = {bool: "boolean", int: "bigint", float: "double"}.get(type(value))
    col = F.col(column) if kind is None else F.col(column).try_cast(kind)
    return df.filter(col == F.lit(value))


def where_bounds(df: DataFrame, bounds: dict[str, tuple], how: str = "all") -> DataFrame:
    """Rows inside bounds. Each bound is ``(low, high, closed)``; None leaves a side open.

    ``how="all"`` joins the conditions with AND, ``"any"`` with OR.
    """
    conds = []
    for name, (low, high, *rest) in bounds.items():
        closed = rest[0] if rest else True
        col = F.col(name)
        if low is not None:
            conds.append(col >= low if closed else col > low)
        if high is not None:
            conds.append(col <= high if closed else col < high)
    if not conds:
        return df
    cond = conds[0]
    for c in conds[1:]:
        cond = (cond & c) if how == "all" else (cond | c)
    return df.filter(cond)


def rows_with_nulls(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where any listed column is NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def drop_nulls(df: DataFrame, cols: list[str], how: str = "any") -> DataFrame:
    """Remove rows with NULL in any (or all) listed columns."""
    return df.dropna(how=how, subset=cols)


def split_sentinel(df: DataFrame, column: str, value=0) -> tuple[DataFrame, DataFrame]:
    """``(rows equal to value, rows different from it)``; NULL is in neither."""
    col = F.col(column)
    return df.filter(col == value), df.filter(col != value)


def first_match(rules: list[tuple[str, Column]], otherwise: str) -> Column:
    """Label of the first rule whose condition holds, else ``otherwise``."""
    expr = None
    for label, cond in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def reconcile(df: DataFrame, rules: list[tuple[str, Column]], otherwise: str = "clean",
              name: str = "reason", count_name: str = "rows") -> DataFrame:
    """Account for every row: count rows per first-matching rule, every label present.

    One pass: conditional counts in one global aggregate, then unpivoted, so a
    label with no rows still appears with 0.
    """
    labels = [label for label, _ in rules] + [otherwise]
    reason = first_match(rules, otherwise)
    counts = df.select(reason.alias("_reason")).agg(*[
        F.count(F.when(F.col("_reason") == F.lit(label), 1)).alias(f"_c{i}") for i, label in enumerate(labels)
    ])
    pairs = ", ".join(f"'{label}', _c{i}" for i, label in enumerate(labels))
    return counts.selectExpr(f"stack({len(labels)}, {pairs}) as ({name}, {count_name})")


def conditional_mean(df: DataFrame, column: str, low: float | None, high: float,
                     low_inclusive: bool = False) -> Column:
    """Scalar subquery: mean of the column over ``low < value <= high`` (no low bound if None)."""
    col = F.col(column)
    cond = col <= F.lit(high)
    if low is not None:
        cond = cond & ((col >= F.lit(low)) if low_inclusive else (col > F.lit(low)))
    return df.select(F.avg(F.when(cond, col))).scalar()


def impute_outliers(df: DataFrame, column: str, upper: float = 100, mean_above: float | None = None,
                    name: str | None = None) -> DataFrame:
    """Replace values above ``upper`` by the mean of the values up to ``upper``.

    ``mean_above`` excludes values at or below it from the mean (the cleaning
    job uses 0, so refunds do not drag the mean down). NULL stays NULL. The
    mean is a scalar subquery computed once by Spark, never a join.
    """
    mean = conditional_mean(df, column, mean_above, upper)
    col = F.col(column)
    repaired = F.when(col > F.lit(upper), mean).otherwise(col)
    return df.withColumn(name or column, repaired)


def recompute_total(df: DataFrame, parts: list[str], name: str = "total_amount") -> DataFrame:
    """Sum of the parts; NULL if any part is NULL. Repeating a part counts it again."""
    total = F.col(parts[0])
    for p in parts[1:]:
        total = total + F.col(p)
    return df.withColumn(name, total)
