"""Summary-table sinks.

Summary rows are stored as parquet partitioned by the UTC day of their window
start (``dt``), so a dashboard query for one day reads one partition.  Fields
that only serve the computation are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.timefmt import text_date
from martflow.sources.topics import write_batch


def with_day(df: DataFrame) -> DataFrame:
    return df if "dt" in df.columns else df.withColumn("dt", text_date(F.col("stt")))


def stats_sink(df: DataFrame, table_dir: str, exclude: Sequence[str] = (), mode: str = "append") -> None:
    """Write summary rows (batch) partitioned by day, without the ``exclude`` columns."""
    with_day(df.drop(*exclude)).write.mode(mode).partitionBy("dt").parquet(table_dir)


def start_stats_sink(stream: DataFrame, table_dir: str, checkpoint: str, trigger: dict,
                     exclude: Sequence[str] = ()):
    """Append a summary stream by day; each micro-batch lands once (file sink)."""
    rows = with_day(stream.drop(*exclude))
    return (rows.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint)
                .partitionBy("dt").outputMode("append").trigger(**trigger).start())


def start_stats_batches(stream: DataFrame, table_dir: str, checkpoint: str, trigger: dict,
                        exclude: Sequence[str] = ()):
    """Write each micro-batch of summary rows to its own folder (replays overwrite it)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(with_day(batch.drop(*exclude)), table_dir, batch_id, partition_by=("dt",))

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                  .trigger(**trigger).start())
