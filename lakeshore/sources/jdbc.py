"""JDBC connector: partitioned table reads, pushed-down queries and writes.

Connection settings (url, user, password, driver) always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000, **options) -> DataFrame:
    """A whole remote table or a query the remote database evaluates.

    With ``partition_column`` and bounds, a table is read by ``num_partitions``
    parallel range queries instead of one connection.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    if table is not None:
        reader = reader.option("dbtable", table)
        if partition_column is not None:
            reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                      .option("upperBound", upper_bound).option("numPartitions", num_partitions or 8))
    else:
        reader = reader.option("query", query)
    return reader.options(**options).load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "ignore", batch_size: int = 10_000,
               num_partitions: int | None = None, **options) -> None:
    """Write a remote table; ``ignore`` leaves an existing table alone, ``overwrite`` replaces it.

    ``num_partitions`` caps the number of concurrent connections.
    """
    if num_partitions is not None:
        df = df.coalesce(num_partitions)
    (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**options).save())
