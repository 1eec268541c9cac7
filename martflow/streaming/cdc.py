"""Change-log jobs as streams: ingest, dimension upserts, replication, routing.

Dimension and replica tables are kept in hash buckets of their key.  A
micro-batch merges its changes into the buckets in which changed keys lie and
leaves all others as they are; a batch that was applied already is skipped, so
a replay after a failure applies nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.json import typed_image
from martflow.operators import cdc, rules
from martflow.operators.catalog import fields
from martflow.sources.parts import BUCKETS, PartTable, merge_buckets
from martflow.sources.topics import list_children
from martflow.sources.tables import read_table


def dedupe_stream(db_changes: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Drop re-delivered change records (same ``seq``) within a watermark on the commit time."""
    return (db_changes.withColumn("commit_time", F.timestamp_millis(F.col("ts_ms")))
                      .withWatermark("commit_time", delay)
                      .dropDuplicatesWithinWatermark(["seq"]))


def ingest_stream(db_changes: DataFrame, database: str | None = "shop_db", tables=None,
                  from_seq: int | None = None, delay: str = "1 hour") -> DataFrame:
    """Normalised change envelopes of a database from a start position on."""
    changes = cdc.normalize_changes(dedupe_stream(db_changes, delay), dedupe=False)
    return cdc.restrict(changes, database, tables, from_seq).select(
        "seq", "database", "table_name", "type", "before", "after")


# ------------------------------------------------------------------ dimension upserts

def _seq_col(name: str) -> str:
    return f"{name}__seq"


def keyed_table(spark: SparkSession, table_dir: str, columns: str, buckets: int = BUCKETS) -> PartTable:
    """A table in ``buckets`` hash buckets, created if absent; choose so many that one bucket suits one task."""
    return PartTable(spark, table_dir, columns, buckets=buckets)


def dimension_images(changes: DataFrame, table: str, names: list[str]) -> DataFrame:
    """Row images of one table; each column has the ``seq`` it came from, null where it has no value."""
    images = (cdc.of_table(changes, table).where(F.col("op").isin("r", "c", "u"))
              .select("seq", *typed_image(F.col("after"), fields(table, ["id", *names]))).where(F.col("id").isNotNull()))
    return images.select("id", *names, *[F.when(F.col(n).isNotNull(), F.col("seq")).alias(_seq_col(n)) for n in names])


def merge_dimension(current: DataFrame, images: DataFrame, names: list[str]) -> DataFrame:
    """Last non-null value per id and column; each column remembers the ``seq`` it came from."""
    return current.unionByName(images).groupBy("id").agg(
        *[F.max_by(F.col(n), F.col(_seq_col(n))).alias(n) for n in names],
        *[F.max(_seq_col(n)).alias(_seq_col(n)) for n in names])


def start_dimension_upserts(db_changes: DataFrame, table: str, names: list[str], table_dir: str,
                            checkpoint: str, trigger: dict, buckets: int = BUCKETS):
    """Keep a dimension table current from the change stream."""
    columns = [f"{n} {t}" for n, t in fields(table, ["id", *names])] + [f"{_seq_col(n)} bigint" for n in names]
    stored = keyed_table(db_changes.sparkSession, table_dir, ", ".join(columns), buckets)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_buckets(stored, batch_id, dimension_images(batch, table, names), "id",
                      lambda current, images: merge_dimension(current, images, names))

    return (cdc.of_table(db_changes, table).writeStream.foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_dimension(spark: SparkSession, table_dir: str, names: list[str]) -> DataFrame:
    return PartTable(spark, table_dir).read().select("id", *names)


# ------------------------------------------------------------------ replication

def replica_images(changes: DataFrame, table: str, names: list[str]) -> DataFrame:
    """Non-empty after images of one table with their ``seq`` as ``_seq``."""
    return (cdc.of_table(changes, table).where(F.col("after").isNotNull() & (F.col("after") != F.lit("{}")))
            .select(*typed_image(F.col("after"), fields(table, ["id", *names])), F.col("seq").alias("_seq"))
            .where(F.col("id").isNotNull()))


def merge_replica(current: DataFrame, images: DataFrame, names: list[str]) -> DataFrame:
    """Whole-row replacement by id, the highest ``seq`` winning."""
    latest = current.unionByName(images).groupBy("id").agg(F.max_by(F.struct(*names, "_seq"), F.col("_seq")).alias("r"))
    return latest.select("id", "r.*")


def start_replication(db_changes: DataFrame, table: str, names: list[str], table_dir: str, checkpoint: str,
                      trigger: dict, buckets: int = BUCKETS):
    """Load a table's after images into an analytic copy, one flush per trigger (about a second)."""
    columns = [f"{n} {t}" for n, t in fields(table, ["id", *names])] + ["_seq bigint"]
    stored = keyed_table(db_changes.sparkSession, table_dir, ", ".join(columns), buckets)

    def flush(batch: DataFrame, batch_id: int) -> None:
        merge_buckets(stored, batch_id, replica_images(batch, table, names), "id",
                      lambda current, images: merge_replica(current, images, names))

    return (cdc.of_table(db_changes, table).writeStream.foreachBatch(flush)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


# ------------------------------------------------------------------ routing

def start_routing(db_changes: DataFrame, rules_source_dir: str, out_dir: str, checkpoint: str, trigger: dict):
    """Route each micro-batch of changes by the rules in force at that batch.

    Rules are re-read every batch.  Dimension tables named by ``hbase`` rules
    are created if absent (string columns from the rule, key ``sink_pk``) and
    upserted first; fact payloads then go to the topic folder named by the
    rule's ``sink_table``.  A table keeps the columns it was created with when
    its rule changes, and a column keeps its value when an update has none.
    Records delivered again, in a later batch too, are dropped.
    """
    spark = db_changes.sparkSession
    tables: dict[str, PartTable] = {}

    def route(batch: DataFrame, batch_id: int) -> None:
        current = rules.current_rules(read_table(spark, rules_source_dir, "rule_changes"))
        changes = rules.drop_deletes(cdc.normalize_changes(batch, dedupe=False))
        routed = rules.routed(rules.match_rules(changes, current)).persist()
        try:
            specs = rules.dim_table_specs(current).collect()  # one row per dimension table
            for spec in specs:
                if spec.table_name not in tables:
                    tables[spec.table_name] = keyed_table(spark, f"{out_dir}/dims/{spec.table_name}", ", ".join(
                        f"`{c}` string" for c in spec.columns) + ", `_seq` bigint")
                table = tables[spec.table_name]
                columns, key = [c for c in table.schema.names if c != "_seq"], spec.pk or "id"
                payload = F.from_json(F.col("payload"), "map<string,string>")
                rows = (routed.where((F.col("sink_type") == rules.DIM_SINK) & (F.col("sink_table") == spec.table_name))
                        .select(*[payload[c].alias(c) for c in columns], F.col("seq").alias("_seq")))

                def merge(current, rows, columns=columns, key=key):
                    known = {c: F.when(F.col(f"`{c}`").isNotNull(), F.col("_seq")) for c in columns}
                    return current.union(rows).groupBy(key).agg(
                        *[F.max_by(F.col(f"`{c}`"), known[c]).alias(c) for c in columns if c != key],
                        F.max("_seq").alias("_seq"))

                merge_buckets(table, batch_id, rows, key, merge)
            facts = routed.where(F.col("sink_type") == rules.FACT_SINK).select("sink_table", F.col("payload").alias("value"))
            (facts.write.mode("overwrite").partitionBy("sink_table").format("text")
                  .save(f"{out_dir}/topics/batch={batch_id:012d}"))
        finally:
            routed.unpersist()

    return (dedupe_stream(db_changes).writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


# ------------------------------------------------------------------ snapshot, then changes

def start_snapshot_then_changes(db_changes: DataFrame, table: str, out_dir: str, checkpoint: str, trigger: dict):
    """One table's snapshot reads, then its later changes, as one ordered change stream with positions.

    The snapshot is landed as the first files of the change folder, so the file
    source hands it over before any change, and the checkpoint keeps it from
    being read twice.  Each micro-batch numbers its rows in ``(snapshot first,
    seq)`` order after the running total of the batches before it; that total is
    stored per batch id next to the rows, so a replayed batch gets the same
    positions.
    """
    spark = db_changes.sparkSession
    totals_dir = f"{out_dir}/_totals"

    def number(batch: DataFrame, batch_id: int) -> None:
        done = sorted(n for n in list_children(spark, totals_dir) if n.startswith("batch="))
        done = [n for n in done if int(n.split("=")[1]) < batch_id]
        offset = 0
        if done:
            offset = spark.read.parquet(f"{totals_dir}/{done[-1]}").first()["total"]
        changes = cdc.normalize_changes(batch, dedupe=False)
        rows = cdc.snapshot_then_changes(changes).withColumn("position", F.col("position") + F.lit(offset))
        rows = rows.persist()
        try:
            rows.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")
            total = offset + rows.count()
            spark.createDataFrame([(total,)], "total bigint").write.mode("overwrite").parquet(
                f"{totals_dir}/batch={batch_id:012d}")
        finally:
            rows.unpersist()

    return (dedupe_stream(cdc.of_table(db_changes, table)).writeStream.foreachBatch(number)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_snapshot_then_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.option("basePath", out_dir).parquet(f"{out_dir}/batch=*").drop("batch")
