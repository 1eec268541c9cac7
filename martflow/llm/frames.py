"""Helpers shared by the corpus operators: stored intermediate tables and Arrow columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.session import run_folder, ship_package


def prepare(spark: SparkSession) -> None:
    """Make the package importable by Python workers and keep their batches small.

    Texts can be very long, so a batch holds at most 2,048 rows and about 16 MB.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of files that every
    executor can reach, and a table used twice is computed once.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, 'corpus')}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """Partitions that a shuffle of this session has."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
