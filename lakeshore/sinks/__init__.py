"""Writers: Parquet folders (plain or partitioned), catalog tables, appends, JDBC."""

from lakeshore.sinks.writers import append, write_partitioned, write_path, write_table

__all__ = ["append", "write_partitioned", "write_path", "write_table"]
