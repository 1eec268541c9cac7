"""The corpus operators applied to the tables of a folder: ``documents``, ``pages``, ``embeddings``, ``labels`` and ``benchmark``.

Each job takes ``(spark, source_dir)``, reads its whole table and returns one row
per document, page, piece or match, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import (copies, language, leaks, lexicon, licenses, metric_tree, packing, pagetext, passages,
                          quality, simhash)
from martflow.llm.frames import stored
from martflow.llm.tokens import default_tokenizer
from martflow.sources.tables import read_table


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document with the byte-level BPE vocabulary and decode it again.

    ``ids_sha256`` digests the decimal ids joined by commas, ``decoded_sha256`` the decoded text.
    """
    tokens = lexicon.encode(read_table(spark, source_dir, "documents"), default_tokenizer())
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return lexicon.decode(tokens, default_tokenizer()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; ``ids_crc32`` is the checksum of a piece's ids."""
    return packing.pack(read_table(spark, source_dir, "documents"), default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint, in hexadecimal digits, and the smallest id of its group."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of exact copies, and whether it is the one that stays."""
    return copies.mark_copies(read_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier run of 20 words, and a digest of the others."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return passages.remove_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pagetext.main_text(read_table(spark, source_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 vectors of largest inner product for every vector whose id is divisible by 20."""
    return metric_tree.top_k(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def _fold(parts: int) -> Column:
    """A fixed part of the documents, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability that a document is good; a fifth of the labels is held out from training."""
    held_out = _fold(5) == 0
    stats = stored(quality.document_statistics(read_table(spark, source_dir, "documents")), "statistics")
    labels = read_table(spark, source_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    score = quality.score(F.col("stats"), quality.fit(stats.join(labels, "doc_id")))
    return stats.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct ``language``, learned from two thirds of them."""
    return language.predict(docs, language.fit(docs.where(_fold(3) != 1)))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out from training."""
    return identify_languages(read_table(spark, source_dir, "documents")).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the licences that its paragraphs name, and the probability of the surest."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = licenses.find_notices(documents).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"), F.max("score").alias("score"),
        F.size(F.collect_set("paragraph")).cast("long").alias("n_notices"))
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"), "score",
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in passages of ten words of benchmark items, and a digest of those items."""
    found = leaks.find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
