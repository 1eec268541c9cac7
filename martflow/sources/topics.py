"""Topics and tables as folders.

A *topic* is a folder that a streaming file sink appends to; its metadata log
makes every micro-batch land exactly once, and a downstream stream reads only
committed files.  A raw table (one parquet file in a folder) is read as a
stream with a file-name filter.  Writes done inside ``foreachBatch`` go to a
folder named for the batch id and are overwritten on replay, so a batch that
runs twice leaves one copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.sources.tables import table_path


def table_stream(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table of ``source_dir`` read as a stream (files are picked up as they land).

    The table is either one parquet file or a folder of parquet files that
    grows as new files land.
    """
    path = table_path(source_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def topic_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic folder written by a streaming file sink, read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A topic folder read as a table (only files committed by the sink)."""
    return spark.read.parquet(path)


def topic_sink(df: DataFrame, path: str, checkpoint: str, partition_by=(), trigger: dict | None = None):
    """Append a stream to a topic folder; returns the started query."""
    writer = (df.writeStream.format("parquet").option("path", path)
                .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def json_topic_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Append rows as JSON text (nulls left out) to a topic folder."""
    lines = df.select(F.to_json(F.struct(*df.columns)).alias("value"))
    return (lines.writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint)
                 .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", partition_by=()) -> None:
    """Idempotent write of one micro-batch's rows: a replay overwrites the same folder."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(batch_folder(path, batch_id))


def _file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    files, place = _file_system(spark, path)
    return files.exists(place)


def is_directory(spark: SparkSession, path: str) -> bool:
    files, place = _file_system(spark, path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    files, place = _file_system(spark, path)
    return [status.getPath().getName() for status in files.listStatus(place)] if files.exists(place) else []


def list_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Data files of a table, a file or a folder, with a stamp that changes when a file is written anew."""
    files, place = _file_system(spark, path)
    status = files.getFileStatus(place)
    found = files.listStatus(place) if status.isDirectory() else [status]
    return {item.getPath().toString(): f"{item.getLen()}-{item.getModificationTime()}" for item in found
            if item.getPath().getName()[0] not in "._"}


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    files, place = _file_system(spark, path)
    stream = files.open(place)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all; it must not exist yet."""
    folder, _, name = path.rpartition("/")
    files, draft = _file_system(spark, f"{folder}/.{uuid.uuid4().hex}")
    stream = files.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    _, place = _file_system(spark, path)
    if files.exists(place) or not files.rename(draft, place):
        files.delete(draft, False)
        raise FileExistsError(f"another writer made {path}")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has made itself."""
    files, place = _file_system(spark, path)
    files.delete(place, True)


def json_table_source(lines: DataFrame, schema, time_expr, view: str, delay: str = "1 second") -> DataFrame:
    """Declare a stream of JSON text (``value``) as a SQL view: typed columns, an event-time
    column ``rowtime`` computed by ``time_expr`` (a Column over the typed columns) and a
    watermark ``delay`` behind it.  ``spark.sql`` can then aggregate it by window."""
    typed = lines.select(F.from_json(F.col("value"), schema).alias("r")).select("r.*")
    table = typed.withColumn("rowtime", time_expr).withWatermark("rowtime", delay)
    table.createOrReplaceTempView(view)
    return table
