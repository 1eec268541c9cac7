"""Prepares the ``documents`` of a folder for language-model training.

Five stages run one after another, each over all that the one before kept: known
languages, exact copies, near duplicates, repeated passages, packing.  Every
stage's result is written to the shared checkpoint folder and read again, so a
lost executor never repeats more than one stage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import copies, packing, passages, simhash
from martflow.llm.bloom import drop_ids
from martflow.llm.frames import stored
from martflow.llm.jobs import identify_languages
from martflow.llm.tokens import default_tokenizer
from martflow.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and name the language of the others, by which they are packed.

    The text decides where it is plain; else the language given holds, and where none is, the likely one.  Short and
    mixed texts resemble no language much; they stay, as does all text if there is no language to learn from.
    """
    def at_least(score: float) -> Column:
        return F.when((F.col("language.lang") != "und") & (F.col("language.score") >= score), F.col("language.lang"))

    found = identify_languages(docs.where(r"text rlike '\\p{L}'"))
    return found.withColumn("lang", F.coalesce(at_least(0.9), "lang", at_least(0.5))).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return copies.drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = stored(simhash.near_duplicates(docs), "near_duplicates")
    return drop_ids(docs, groups.where("doc_id != component_id").select("doc_id"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that occur earlier; documents stay, if only with the rest of their text."""
    cleaned = passages.remove_repeats(docs)
    columns = {name: F.col(f"rest.{name}") for name in docs.columns if name not in ("doc_id", "text")}
    columns |= {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*(columns[name].alias(name) for name in docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1,024 tokens, each of one language."""
    return packing.pack(docs, default_tokenizer(), apart="lang").withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language", known_languages),
    ("exact copies", without_copies),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
