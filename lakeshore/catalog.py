"""Zones (databases at a location), external tables, CTAS and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


# Zones this process created: only these may be dropped with their files.
_CREATED_ZONES: set[tuple[str, str]] = set()


def create_zone(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Create a database at a location if missing, and describe it."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)} LOCATION '{location}'")
        _CREATED_ZONES.add((name, location.rstrip("/")))
    return spark.sql(f"DESCRIBE DATABASE {_quote(name)}")


def reset_zone(spark: SparkSession, name: str, location: str, protected: list[str] = ()) -> DataFrame:
    """Take all tables out of a zone, or create it, and describe it.

    A zone that this process created is dropped with its managed files and created again at
    ``location``, which must not contain, or lie inside, any ``protected`` folder (such as raw
    data). One left by an earlier process stays and loses its tables and views, but no
    file; if it has managed tables, whose files would go with them, it is refused.
    """
    loc = location.rstrip("/")
    for p in protected:
        p = p.rstrip("/")
        if loc == p or p.startswith(loc + "/") or loc.startswith(p + "/"):
            raise ValueError(f"zone location {location} overlaps protected folder {p}")
    own = {zone for zone in _CREATED_ZONES if zone[0] == name}
    if own:
        spark.sql(f"DROP DATABASE IF EXISTS {_quote(name)} CASCADE")
        _CREATED_ZONES.difference_update(own)
    elif spark.catalog.databaseExists(name):
        tables = [t for t in spark.catalog.listTables(name) if not t.isTemporary]
        if managed := [t.name for t in tables if t.tableType == "MANAGED"]:
            raise ValueError(f"zone {name} was not created here and has managed tables {managed}; it is not reset")
        for t in tables:
            spark.sql(f"DROP {'VIEW' if t.tableType == 'VIEW' else 'TABLE'} {_quote(name)}.{_quote(t.name)}")
    return create_zone(spark, name, location)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   schema: StructType | None = None, options: dict | None = None,
                   replace: bool = True) -> DataFrame:
    """Declare a table over files in place (no copy); schema given or taken from the files."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **(options or {}))
    if spark.catalog.listColumns(name) and _is_partitioned(spark, name):
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def create_table_as(spark: SparkSession, name: str, query: DataFrame, replace: bool = True,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Materialise a query as a managed Parquet table; ``replace`` makes reruns safe."""
    writer = query.write.format("parquet").mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return spark.table(name)


def define_view(spark: SparkSession, name: str, query: DataFrame | str) -> DataFrame:
    """Name a frame or a SQL text as a session view, so later SQL and views can build on it."""
    frame = spark.sql(query) if isinstance(query, str) else query
    frame.createOrReplaceTempView(name)
    return spark.table(name)


def read_files_sql(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Files queried by path in SQL (``SELECT * FROM parquet.`path```)."""
    return spark.sql(f"SELECT * FROM {fmt}.`{path}`")


COLUMN_LIST = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("is_partition", T.BooleanType()),
])


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """Column name, 1-based position, type and partition flag of catalog tables.

    Reads catalog metadata only; no table data is touched.
    """
    rows = []
    for name in names:
        short = name.split(".")[-1]
        for i, col in enumerate(spark.catalog.listColumns(name), start=1):
            rows.append((short, col.name, i, col.dataType, bool(col.isPartition)))
    return spark.createDataFrame(rows, COLUMN_LIST)
