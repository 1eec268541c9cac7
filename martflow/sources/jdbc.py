"""Reading from and writing to a relational database over JDBC.

Lookup queries may ask for ``camelCase`` column names, as bean-style
consumers expect.  Reads are split into ranges of a numeric column so that
large tables load in parallel; summary rows are written in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators.dims import camel_case_columns


def jdbc_scan(spark: SparkSession, url: str, query: str, camel_case: bool = False,
              properties: dict[str, str] | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Rows of a SQL query; all rows are returned.  With ``partition_column`` and bounds, the
    read is split into ``num_partitions`` ranges read in parallel."""
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
                        .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                        .option("numPartitions", num_partitions or 8))
    else:
        reader = reader.option("query", query)
    rows = reader.load()
    return camel_case_columns(rows) if camel_case else rows


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Append rows to a table, binding columns by name, in batches of ``batch_size``."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
