"""Delimited text lines (``id,text,seconds``) as typed rows with event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIMITED_SCHEMA = "id string, text string, seconds bigint"


def parse_delimited(lines: DataFrame, schema: str = DELIMITED_SCHEMA, seconds_col: str = "seconds") -> DataFrame:
    """Split each ``value`` line on commas into typed columns and add ``rowtime`` from the seconds field."""
    parsed = lines.select(F.from_csv(F.col("value"), schema).alias("r")).select("r.*")
    return parsed.withColumn("rowtime", F.timestamp_seconds(F.col(seconds_col)))


def delimited_stream(spark, folder: str) -> DataFrame:
    """Text lines of a folder as a stream (one ``value`` per line)."""
    return spark.readStream.format("text").load(folder)
