"""Ten-second sums that grow with each micro-batch.

Each input stream sums its own rows per batch and appends them to a table of its
own; readers add the tables up.  No window waits for a watermark, so a quiet input
holds no other back, and rows that come late still count in their window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.timefmt import day_part, window_start_ms
from martflow.sources.parts import PartTable

WINDOW_MS = 10_000
MOST_FOLDERS = 8  # per day, before the rows of several batches are added up


def summed(measures: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Measure rows in the same shape, one per window and combination of all columns but ``sums``.

    ``ts`` becomes the smallest of the window, so that summing again gives the same totals.
    """
    keys = [name for name in measures.columns if name not in (*sums, "ts")]
    totals = [F.sum(name).cast(measures.schema[name].dataType).alias(name) for name in sums]
    return (measures.where(F.col("ts").isNotNull())
                    .groupBy(window_start_ms(F.col("ts"), WINDOW_MS).alias("_window"), *keys)
                    .agg(F.min("ts").alias("ts"), *totals).select(measures.columns))


def add_sums(table: PartTable, number: int, measures: DataFrame, sums: Sequence[str]) -> None:
    """Add the sums of micro-batch ``number``; a batch that comes again counts once."""
    table.write(number, summed(measures, sums), day_part(F.col("ts")))
    table.compact(day_part(F.col("ts")), MOST_FOLDERS, lambda rows: summed(rows, sums))


def start_sums(stream: DataFrame, measures: Callable[[DataFrame], DataFrame], sums: Sequence[str], table_dir: str,
               checkpoint: str, trigger: dict, reread: bool = False):
    """Sum what ``measures`` makes of each micro-batch; its rows hold the event time ``ts`` in ms.

    With ``reread`` a batch is kept while it is summed, for measures that read it several times.
    """
    spark = stream.sparkSession
    table = PartTable(spark, table_dir, measures(spark.createDataFrame([], stream.schema)).schema)

    def add(batch: DataFrame, number: int) -> None:
        batch = batch.persist() if reread else batch
        try:
            add_sums(table, number, measures(batch), sums)
        finally:
            if reread:
                batch.unpersist()

    return stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def closed_windows(tables: Iterable[PartTable], delay_ms: int) -> DataFrame:
    """Rows of several tables whose window ended at least ``delay_ms`` before the newest event of any of them."""
    first, *others = [table.read() for table in tables]
    for rows in others:
        first = first.unionByName(rows)
    newest = first.agg(F.max("ts")).first()[0]
    return first.where(window_start_ms(F.col("ts"), WINDOW_MS) + WINDOW_MS + delay_ms <= F.lit(newest))
