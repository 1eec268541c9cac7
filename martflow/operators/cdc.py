"""Database change records: the change envelope, after images, retract and snapshot views.

A raw change record names its table in a dotted ``topic``
(``server.database.table``), an operation code and JSON before/after images.
Records may be delivered twice; copies share ``seq`` and are identical, so a
change is one distinct ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import typed_image
from martflow.operators.catalog import fields
from martflow.operators.ordered import with_global_position

EMPTY_IMAGE = "{}"


def change_type(op):
    """Operation code to change type: snapshot reads and creates are inserts."""
    return (F.when(op.isin("c", "r"), F.lit("insert"))
             .when(op == F.lit("u"), F.lit("update"))
             .when(op == F.lit("d"), F.lit("delete")))


def topic_part(index: int):
    return F.try_element_at(F.split(F.col("topic"), r"\."), F.lit(index))


def of_table(db_changes: DataFrame, table: str) -> DataFrame:
    """Records of one table (the last part of the topic); the filter reaches the scan.

    When the records are stored partitioned by ``table_name``, only that
    partition is read.
    """
    if "table_name" in db_changes.columns:
        return db_changes.where(F.col("table_name") == F.lit(table))
    return db_changes.where(F.col("topic").endswith("." + table))


def by_table(db_changes: DataFrame) -> DataFrame:
    """Raw records with ``table_name``, to be stored partitioned by table."""
    return db_changes.withColumn("table_name", topic_part(3))


def normalize_changes(db_changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """The change envelope: one row per distinct ``seq``.

    ``database`` and ``table_name`` are the second and third parts of the topic;
    a missing image becomes ``{}``.  ``op`` and ``ts_ms`` are kept for later steps.
    """
    rows = db_changes.dropDuplicates(["seq"]) if dedupe else db_changes
    return rows.select(
        "seq",
        topic_part(2).alias("database"),
        topic_part(3).alias("table_name"),
        change_type(F.col("op")).alias("type"),
        F.coalesce(F.col("before"), F.lit(EMPTY_IMAGE)).alias("before"),
        F.coalesce(F.col("after"), F.lit(EMPTY_IMAGE)).alias("after"),
        "op", "ts_ms")


def after_images(changes: DataFrame) -> DataFrame:
    """Only the new image of each change: deletes give ``{}``."""
    return changes.select("seq", "table_name", F.col("after").alias("after_json"))


def restrict(changes: DataFrame, database: str | None = None, tables=None,
             from_seq: int | None = None) -> DataFrame:
    """Changes of one database, some tables (all when ``None``), from a position on."""
    out = changes
    if database is not None:
        out = out.where(F.col("database") == F.lit(database))
    if tables:
        out = out.where(F.col("table_name").isin(list(tables)))
    if from_seq is not None:
        out = out.where(F.col("seq") >= F.lit(from_seq))
    return out


def duplicate_records(db_changes: DataFrame) -> DataFrame:
    """Per table, how many changes were delivered more than once and how many extra rows that made."""
    per_seq = (db_changes.groupBy(topic_part(3).alias("table_name"), "seq")
                         .agg(F.count(F.lit(1)).alias("n")))
    return (per_seq.groupBy("table_name")
                   .agg(F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).cast("bigint").alias("dup_seqs"),
                        F.sum(F.col("n") - 1).cast("bigint").alias("extra_rows"))
                   .where(F.col("dup_seqs") > 0))


def latest_rows(changes: DataFrame, table: str, names: list[str]) -> DataFrame:
    """Current rows of a table by upsert: per id the latest change wins whole, a delete removes it.

    Adds ``changes``, the number of distinct changes seen for the id.  The id of a
    delete comes from its before image.
    """
    spec = fields(table, ["id", *names])
    after = F.struct(*typed_image(F.col("after"), spec))
    before_id = typed_image(F.col("before"), fields(table, ["id"]))[0]
    keyed = changes.select("seq", "type", after.alias("a"),
                           F.coalesce(after["id"], before_id).alias("id"))
    latest = (keyed.groupBy("id")
                   .agg(F.max_by(F.struct("type", "a"), F.col("seq")).alias("last"),
                        F.count(F.lit(1)).alias("changes")))
    return (latest.where(F.col("last.type") != F.lit("delete"))
                  .select("id", *[F.col(f"last.a.{n}").alias(n) for n in names], "changes"))


def retract_rows(changes: DataFrame, table: str) -> DataFrame:
    """A table's changes as additions and retractions of typed rows.

    An insert adds its after row, a delete retracts its before row and an update
    retracts the before row, then adds the after row.
    """
    spec = fields(table)
    before = F.struct(F.lit(False).alias("is_add"), F.lit(0).alias("step"),
                      *typed_image(F.col("before"), spec))
    after = F.struct(F.lit(True).alias("is_add"), F.lit(1).alias("step"),
                     *typed_image(F.col("after"), spec))
    rows = changes.select("seq", F.explode(
        F.when(F.col("type") == "insert", F.array(after))
         .when(F.col("type") == "delete", F.array(before))
         .when(F.col("type") == "update", F.array(before, after))).alias("r"))
    return rows.select("seq", "r.*").drop("step")


def snapshot_then_changes(changes: DataFrame, bucket_rows: int = 1 << 20) -> DataFrame:
    """Snapshot reads first, then later changes in ``seq`` order, with a 1-based position."""
    phased = changes.withColumn("_phase", F.when(F.col("op") == F.lit("r"), 0).otherwise(1))
    return (with_global_position(phased, "_phase", "seq", "position", bucket_rows=bucket_rows)
            .select(F.col("position").cast("bigint").alias("position"), "seq", "type", "before", "after"))


def replicated_rows(changes: DataFrame, table: str, names: list[str]) -> DataFrame:
    """Rows loaded into an analytic copy from after images: per id the latest image wins
    whole (nulls included); empty images (deletes) load nothing."""
    spec = fields(table, ["id", *names])
    images = (changes.where(F.col("after") != F.lit(EMPTY_IMAGE))
                     .select("seq", F.struct(*typed_image(F.col("after"), spec)).alias("img"))
                     .where(F.col("img.id").isNotNull()))
    latest = images.groupBy(F.col("img.id").alias("id")).agg(F.max_by("img", F.col("seq")).alias("img"))
    return latest.select("id", *[F.col(f"img.{n}").alias(n) for n in names])
