"""Exact copies of texts, found with a Bloom filter so that only rows that may have copies are shuffled.

A first pass over the hashes fills a filter with those that may occur twice; a
second sends only matching rows to be grouped.  All others are known to be
alone and pass straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.bloom import maybe_repeated
from martflow.llm.frames import stored


def text_digest(text: str) -> Column:
    """SHA-256 of the text in UTF-8, null counting as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _groups(rows: DataFrame) -> DataFrame:
    return stored(rows.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
                  "groups")


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row, which of the rows with the same text stays: the one with the largest id.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Null and empty texts are equal.  Rows that share the
    largest id all stay; a null id is smaller than any other.
    """
    digests = stored(docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("text_sha256")), "digests")
    key = F.xxhash64("text_sha256")
    rows = digests.withColumn("again", maybe_repeated(digests.select(key))(key))
    alone = rows.where("not again").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias(
        "group_size"), F.lit(True).alias("kept"), "text_sha256")
    again = rows.where("again").drop("again")
    copies = again.join(_groups(again), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return alone.union(copies)


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each text, as :func:`mark_copies` chooses it; all columns stay as they are."""
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"), text_digest(text).alias("text_sha256"))
    key = F.xxhash64("text_sha256")
    test = maybe_repeated(rows.select(key))
    again = rows.where(test(key))
    groups = _groups(again.select("doc_id", "text_sha256")).withColumnRenamed("text_sha256", "digest")
    stays = (again.text_sha256 == groups.digest) & again.doc_id.eqNullSafe(groups.keep_id)
    return rows.where(~test(key)).select("row.*").union(again.join(groups, stays, "left_semi").select("row.*"))
