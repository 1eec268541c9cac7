"""Search keywords: tokenize typed phrases, segment Han text against a dictionary, count per window.

Tokens of a phrase, after lower-casing: each maximal run of Latin letters and
digits is a token; inside each maximal run of Han characters every occurrence
of a dictionary word is a token (overlapping and nested ones too), and each
Han character that no occurrence covers is a one-character token.  Anything
else separates tokens.  Tokens are ordered by start offset, then length.

The work is done once per distinct phrase and joined back to the search rows.
Dictionary occurrences are found by joining each Han character position with
the dictionary words that start with that character, then comparing the
substring; the dictionary does not grow with traffic and is broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.text import HAN_RUN, SEARCH_SOURCE, TOKEN_RUN
from martflow.functions.timefmt import emit_time_ms, format_ts, rowtime

_RUN_SPLIT = TOKEN_RUN[1:-1]  # the same alternation, without the capture group


def phrase_runs(phrases: DataFrame, text_col: str = "phrase") -> DataFrame:
    """Runs of a text: ``run_idx`` (0-based), ``run``, ``is_han`` and ``run_start``, the
    0-based character offset of the run in the text."""
    text = F.col(text_col)
    runs = F.regexp_extract_all(text, F.lit(TOKEN_RUN), 1)
    gaps = F.split(text, _RUN_SPLIT, -1)
    pairs = F.transform(runs, lambda r, i: F.struct(r.alias("run"),
                                                   F.length(F.element_at(gaps, i + 1)).alias("gap")))
    x = phrases.select(text_col, F.posexplode(pairs).alias("run_idx", "p"))
    in_text = Window.partitionBy(text_col).orderBy("run_idx").rowsBetween(Window.unboundedPreceding, 0)
    run_len = F.length(F.col("p.run"))
    return x.select(text_col, "run_idx", F.col("p.run").alias("run"),
                    F.col("p.run").rlike("^" + HAN_RUN + "$").alias("is_han"),
                    (F.sum(F.col("p.gap") + run_len).over(in_text) - run_len).alias("run_start"))


def dictionary_index(word_dict: DataFrame) -> DataFrame:
    """Dictionary words keyed by their first character, for occurrence search."""
    words = word_dict.where(F.col("word").isNotNull() & (F.length("word") > 0)).select("word")
    return words.select(
        F.col("word").alias("dict_word"),
        F.lower(F.col("word")).alias("_match"),
        F.substring(F.lower(F.col("word")), 1, 1).alias("_first"),
        F.length(F.col("word")).alias("wlen"))


def han_positions(runs: DataFrame, text_col: str = "phrase") -> DataFrame:
    """One row per Han character: run, position ``i`` within the run and the lower-cased character."""
    han = runs.where(F.col("is_han")).select(text_col, "run_idx", "run_start", F.lower("run").alias("run"))
    return (han.select("*", F.explode(F.sequence(F.lit(0), F.length("run") - 1)).alias("i"))
               .withColumn("ch", F.substring(F.col("run"), F.col("i") + 1, 1)))


def dictionary_occurrences(positions: DataFrame, index: DataFrame) -> DataFrame:
    """Every occurrence of a dictionary word inside a Han run (overlaps and nesting kept)."""
    j = positions.join(index, positions["ch"] == index["_first"], "inner")
    return (j.where(F.substring(F.col("run"), F.col("i") + 1, F.col("wlen")) == F.col("_match"))
             .drop("_first", "_match"))


def phrase_segments(phrases: DataFrame, word_dict: DataFrame, text_col: str = "phrase") -> DataFrame:
    """Dictionary words found in the Han text of each phrase: phrase, start_pos, word."""
    occ = dictionary_occurrences(han_positions(phrase_runs(phrases, text_col), text_col),
                                 dictionary_index(word_dict))
    return occ.select(F.col(text_col).alias("phrase"),
                      (F.col("run_start") + F.col("i")).cast("int").alias("start_pos"),
                      F.col("dict_word").alias("word"))


def phrase_tokens(phrases: DataFrame, word_dict: DataFrame, text_col: str = "phrase") -> DataFrame:
    """Tokens of each phrase: ``pos`` (1-based, by start then length) and ``word``."""
    runs = phrase_runs(phrases, text_col)
    positions = han_positions(runs, text_col)
    occ = dictionary_occurrences(positions, dictionary_index(word_dict))
    latin = runs.where(~F.col("is_han")).select(text_col, "run_idx", F.lit(0).alias("start"),
                                                 F.length("run").alias("len"), F.lower("run").alias("word"))
    words = occ.select(text_col, "run_idx", F.col("i").alias("start"), F.col("wlen").alias("len"),
                       F.lower("dict_word").alias("word"))
    # A Han character is covered when an occurrence starting at or before it ends after it.
    marks = (occ.select(text_col, "run_idx", F.col("i"), (F.col("i") + F.col("wlen")).alias("end"),
                        F.lit(0).alias("kind"), F.lit(None).cast("string").alias("ch"))
                .unionByName(positions.select(text_col, "run_idx", "i", F.lit(None).cast("int").alias("end"),
                                              F.lit(1).alias("kind"), "ch")))
    upto = (Window.partitionBy(text_col, "run_idx").orderBy("i", "kind")
                  .rowsBetween(Window.unboundedPreceding, 0))
    singles = (marks.withColumn("_reach", F.max("end").over(upto))
                    .where((F.col("kind") == 1) & ~F.coalesce(F.col("_reach") > F.col("i"), F.lit(False)))
                    .select(text_col, "run_idx", F.col("i").alias("start"), F.lit(1).alias("len"),
                            F.col("ch").alias("word")))
    tokens = latin.unionByName(words).unionByName(singles)
    order = Window.partitionBy(text_col).orderBy("run_idx", "start", "len")
    return tokens.select(text_col, F.row_number().over(order).cast("int").alias("pos"), "word")


def keyword_tokens(search: DataFrame, word_dict: DataFrame) -> DataFrame:
    """Tokens of every search row (``seq``, ``full_word``, ``ts``): seq, pos, word, ts.

    Phrases are tokenized once per distinct text and joined back to the rows.
    """
    distinct = search.select(F.col("full_word").alias("phrase")).distinct()
    tokens = phrase_tokens(distinct, word_dict)
    return (search.join(tokens, search["full_word"] == tokens["phrase"], "inner")
                  .select("seq", "pos", "word", "ts"))


def keyword_stats(tokens: DataFrame, window: str = "10 seconds", source: str = SEARCH_SOURCE) -> DataFrame:
    """Ten-second keyword counts: keyword, ct, source, stt, edt and the emit time ``ts``."""
    timed = tokens if "rowtime" in tokens.columns else tokens.withColumn("rowtime", rowtime(F.col("ts")))
    agg = (timed.groupBy(F.window("rowtime", window).alias("w"), "word")
                .agg(F.count(F.lit(1)).alias("ct")))
    return agg.select(F.col("word").alias("keyword"), "ct", F.lit(source).alias("source"),
                      format_ts(F.col("w.start")).alias("stt"), format_ts(F.col("w.end")).alias("edt"),
                      emit_time_ms().alias("ts"))


def product_keyword_stats(product_stats: DataFrame, word_dict: DataFrame) -> DataFrame:
    """Keywords in the names of clicked, carted and ordered products: keyword, source, ct, stt, edt.

    A token adds the counts of the product's window once for each time the name holds it.
    """
    counts = {"CLICK": "click_ct", "CART": "cart_ct", "ORDER": "order_ct"}
    named = product_stats.where(F.col("sku_name").isNotNull())
    names = named.select(F.col("sku_name").alias("phrase")).distinct()
    words = phrase_tokens(names, word_dict).groupBy("phrase", "word").agg(F.count(F.lit(1)).alias("times"))
    sums = (named.select("sku_name", "stt", "edt", *counts.values())
                 .join(words, F.col("sku_name") == F.col("phrase"))
                 .groupBy("stt", "edt", "word")
                 .agg(*[F.sum(F.col(c) * F.col("times")).alias(c) for c in counts.values()]))
    rows = F.array(*[F.struct(F.lit(source).alias("source"), F.col(c).alias("ct")) for source, c in counts.items()])
    return (sums.select(F.col("word").alias("keyword"), "stt", "edt", F.inline(rows)).where(F.col("ct") > 0)
                .select("keyword", "source", "ct", "stt", "edt"))
