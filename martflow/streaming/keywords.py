"""Search keyword counts from the page stream.

Tokenizing orders tokens within a phrase, which needs window functions that
a stream cannot run, so each micro-batch is tokenized as a batch inside
``foreachBatch``.  The batch's counts per ten-second window and keyword are
written to a folder named for the batch; counts are additive, so the summary
table is their sum per ``(window, keyword)`` and a replayed batch overwrites
its own folder.  Rows behind the one-second watermark of the stream are
dropped before counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.timefmt import rowtime
from martflow.operators import keywords, logs
from martflow.sources.topics import write_batch


def start_keyword_counts(pages: DataFrame, word_dict: DataFrame, table_dir: str, checkpoint: str, trigger: dict,
                         window: str = "10 seconds", delay: str = "1 second"):
    searched = (logs.search_phrases(pages).withColumn("rowtime", rowtime(F.col("ts")))
                .withWatermark("rowtime", delay)
                .dropDuplicatesWithinWatermark(["seq"]))

    def count(batch: DataFrame, batch_id: int) -> None:
        tokens = keywords.keyword_tokens(batch.drop("rowtime"), word_dict)
        stats = keywords.keyword_stats(tokens, window)
        write_batch(stats.withColumn("dt", F.to_date(F.substring("stt", 1, 10))), table_dir, batch_id,
                    partition_by=("dt",))

    return (searched.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def read_keyword_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = spark.read.parquet(table_dir)
    return (rows.groupBy("keyword", "source", "stt", "edt")
                .agg(F.sum("ct").alias("ct"), F.max("ts").alias("ts"))
                .select("keyword", "ct", "source", "stt", "edt", "ts"))
