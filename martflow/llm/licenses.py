"""Licence notices in documents, by a trained paragraph classifier that templates confirm.

A sparse logistic regression over pairs of neighbouring words tells licence
families from ordinary paragraphs.  It is trained on the notices below and on
paragraphs of the corpus itself, which also set how sure it must be before a
paragraph counts as licensed.  A prediction stands only if the paragraph holds
most of one of the family's notices.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.frames import stored

# How the source files of a program say that a GNU licence holds.
HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
          "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
          "version.")
# Usual notices of each licence family.
NOTICES = {
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.",
                 "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
                 HEADER.format("program", "Affero General", 3), "SPDX-License-Identifier: AGPL-3.0"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0.",
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                   "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["Released under the BSD License.", "Licensed under the BSD 3-Clause License.",
            "Licensed under the BSD 2-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License.",
                  "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                     "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                     "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "CC0-1.0": ["Released under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0 Universal.",
                "SPDX-License-Identifier: CC0-1.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "Licensed under the GNU General Public License v2.0.", HEADER.format("program", "General", 2),
                "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License v3.0.", HEADER.format("program", "General", 3),
                "SPDX-License-Identifier: GPL-3.0"],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
            "SPDX-License-Identifier: ISC"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.",
                 "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
                 HEADER.format("library", "Lesser General", 3), HEADER.format("program", "Lesser General", 3),
                 "SPDX-License-Identifier: LGPL-3.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "SPDX-License-Identifier: MIT"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "SPDX-License-Identifier: MPL-2.0"],
}
FAMILIES = tuple(NOTICES)
# Short names of the licences, and short notices that name them so.
NAMES = {"AGPL-3.0": ["AGPLv3", "AGPL-3.0"], "Apache-2.0": ["Apache-2.0", "Apache 2.0"],
         "BSD": ["BSD", "BSD-2-Clause", "BSD-3-Clause"], "CC-BY-4.0": ["CC-BY-4.0"], "CC-BY-NC-4.0": ["CC-BY-NC-4.0"],
         "CC-BY-SA-4.0": ["CC-BY-SA-4.0"], "CC0-1.0": ["CC0"], "GPL-2.0": ["GPLv2", "GPL-2.0"],
         "GPL-3.0": ["GPLv3", "GPL-3.0"], "ISC": ["ISC"], "LGPL-3.0": ["LGPLv3", "LGPL-3.0"], "MIT": ["MIT"],
         "MPL-2.0": ["MPL-2.0", "MPLv2"]}
SHORT = ["License: {}", "{} licensed.", "Available under the {}.", "SPDX-License-Identifier: {}"]
# First lines of whole licence texts.
HEADINGS = {"Apache-2.0": ["Apache License Version 2.0, January 2004"],
            "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
            "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"]}
# Words around a licence's name, which tell nothing of the family.
PHRASES = ["This work is licensed under the", "This work is licensed under a", "Released under the", "Licensed under the",
           "Available under the", "SPDX-License-Identifier", "This program is free software", "This library is free software"]


def word_pairs(line: str) -> Column:
    """Hashes of a line's neighbouring words, each once; the last word stands alone."""
    words = F.array_remove(F.split(F.lower(F.col(line)), r"[^\p{L}\p{N}+-]+"), "")
    after = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    return F.array_distinct(F.zip_with(words, after, lambda a, b: F.xxhash64(a, b)))


def _paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))


def _passages(docs: DataFrame) -> DataFrame:
    """All lines, and the text of those that a sentence was wrapped over once more as a whole (``joined``).

    ``paragraph`` is the number of the (first) line, ``block`` that of the first line of the wrapped text.
    A line goes on in the next if it has no full stop at its end.
    """
    lines = F.split("text", "\n")
    goes_on = ("lines[i - 1] rlike '[\\\\p{L}\\\\p{N},;:/)\"-]\\\\s*$' "
               "and lines[i] rlike '[\\\\p{L}\\\\p{N}]'")
    starts = f"filter(sequence(0, size(lines) - 1), i -> i = 0 or not ({goes_on}))"
    blocks = ("transform(starts, (start, k) -> struct(start, slice(lines, start + 1, "
              "coalesce(get(starts, k + 1), size(lines)) - start) as lines))")
    rows = ("concat(transform(block.lines, (line, k) -> struct(block.start + k as paragraph, line, false as joined)), "
            "if(size(block.lines) > 1, array(struct(block.start as paragraph, array_join(block.lines, ' ') as line, "
            "true as joined)), array()))")
    return (docs.where("text is not null").select("doc_id", lines.alias("lines"))
            .select("doc_id", "lines", F.expr(starts).alias("starts"))
            .select("doc_id", F.explode(F.expr(blocks)).alias("block"))
            .select("doc_id", F.col("block.start").alias("block"), F.explode(F.expr(rows)).alias("row"))
            .select("doc_id", "block", "row.*"))


def _notices(spark: SparkSession) -> DataFrame:
    """``label`` (place in :data:`FAMILIES`), the notice and its word pairs."""
    rows = [(label, notice) for label, family in enumerate(FAMILIES) for notice in
            [*NOTICES[family], *HEADINGS.get(family, []), *(form.format(name) for form in SHORT for name in NAMES[family])]]
    return spark.createDataFrame(rows, "label int, line string").withColumn("pairs", word_pairs("line"))


def _overlap(pairs: str, notice: str) -> Column:
    return F.size(F.array_intersect(pairs, notice)) / F.size(notice)


def _templates(spark: SparkSession) -> DataFrame:
    """Each notice with its ``telling`` pairs, without usual phrases, and all pairs ``known`` of its family."""
    notices = _notices(spark).withColumnRenamed("pairs", "notice")
    phrases = (spark.createDataFrame([(phrase,) for phrase in PHRASES], "line string")
               .agg(F.flatten(F.collect_list(F.slice(word_pairs("line"), 1, F.size(word_pairs("line")) - 1))).alias("phrases")))
    known = notices.groupBy("label").agg(F.array_distinct(F.flatten(F.collect_list("notice"))).alias("known"))
    return (notices.join(F.broadcast(known), "label").crossJoin(F.broadcast(phrases))
            .select(F.col("label").alias("family"), "notice", "known", F.array_except("notice", "phrases").alias("telling")))


def _named(match: Column, other: Column) -> Column:
    """Whether a paragraph has half of what tells a match's notice from the family of another match."""
    telling = F.array_except(match["telling"], other["known"])
    return (F.size(telling) > 0) & (2 * F.size(F.array_intersect(telling, match["pairs"])) >= F.size(telling))


def fit(docs: DataFrame, sample: int = 6_000, false_rate: float = 0.001) -> tuple[DataFrame, list[float]]:
    """Train on the notices and about ``sample`` random paragraphs of the corpus that hold no notice.

    Returns the weights of each word pair by family, relative to those of
    ordinary paragraphs, and the intercepts, lowered so that no more than
    ``false_rate`` of ordinary paragraphs pass.
    """
    spark = docs.sparkSession
    notices = _notices(spark).cache()
    paragraphs = _paragraphs(docs).where("line rlike '[^ ]+ +[^ ]'")
    total = max(1, paragraphs.count())
    drawn = paragraphs.where(F.rand(10) < sample / total).select("line").withColumn("pairs", word_pairs("line"))
    templates = F.broadcast(notices.select(F.col("pairs").alias("notice")))
    licensed = drawn.join(templates, F.arrays_overlap("pairs", "notice") & (_overlap("pairs", "notice") >= 0.5),
                          "left_anti")
    ordinary = stored(licensed.select(F.lit(len(FAMILIES)).alias("label"), "pairs"), "ordinary")
    # Half of the notice, with and without it, teaches parts of notices as well.
    half = F.ceil(F.size("pairs") / 2).cast("int")
    known = notices.select("label", F.explode(F.array("pairs", F.slice("pairs", 1, half),
                                                      F.slice("pairs", half, F.size("pairs")))).alias("pairs"))
    rows = known.union(ordinary).select("label", F.col("pairs").cast("array<string>").alias("pairs"),
                                        F.when(F.col("label") < len(FAMILIES), 20.0).otherwise(1.0).alias("weight"))
    counter = CountVectorizer(inputCol="pairs", outputCol="features", binary=True, minDF=1, vocabSize=20_000).fit(known.select(
        F.col("pairs").cast("array<string>").alias("pairs")))
    vectors = counter.transform(rows).cache()
    model = LogisticRegression(maxIter=60, regParam=1e-3, elasticNetParam=0.3, family="multinomial",
                               weightCol="weight", standardization=False).fit(vectors)
    last = len(FAMILIES)
    raw = vector_to_array("rawPrediction")
    margin = F.array_max(F.slice(raw, 1, last)) - raw[last]
    high = (model.transform(vectors.where(F.col("label") == last)) if model.numClasses > last else vectors.limit(0)
            .withColumn("rawPrediction", F.col("features"))).select(
        F.percentile_approx(margin, 1 - false_rate, 10_000)).first()[0]
    matrix, intercepts = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    if model.numClasses <= last:  # no ordinary paragraph to learn from
        matrix, intercepts = [*matrix, 0 * matrix[0]], [*intercepts, 0.0]
    vectors.unpersist()
    notices.unpersist()
    weights = [(int(pair), [float(matrix[k][i] - matrix[last][i]) for k in range(last)])
               for i, pair in enumerate(counter.vocabulary)]
    return (spark.createDataFrame(weights, "pair long, weights array<double>"),
            [float(intercepts[k] - intercepts[last]) - max(0.0, high or 0.0) for k in range(last)])


def find_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", agreement: float = 0.6) -> DataFrame:
    """Paragraphs (lines, or the first line of wrapped text) that hold a licence notice, a row for each family named.

    Returns ``doc_id``, ``paragraph`` (from 0), ``license``, ``score`` (the
    family's probability against all others and ordinary text) and
    ``agreement``, the share of the closest notice's word pairs that the
    paragraph has; lower ones than ``agreement`` are left out.  Null and empty
    texts have no notice.  Repeated rows are taken as one document.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    weights, intercepts = fit(docs)
    place = ["doc_id", "block", "paragraph", "joined"]
    pairs = _passages(docs).select(*place, F.explode(word_pairs("line")).alias("pair"))
    sums = [F.sum(F.col("weights")[k]) + value for k, value in enumerate(intercepts)]
    scored = (pairs.join(F.broadcast(weights), "pair").groupBy(*place)
              .agg(F.array(*sums).alias("logits"), F.collect_set("pair").alias("pairs")))
    licensed = scored.where(F.array_max("logits") > 0)
    matches = (licensed.crossJoin(F.broadcast(_templates(docs.sparkSession)))
               .withColumn("agreement", _overlap("pairs", "notice")).where(F.col("agreement") >= agreement)
               .withColumn("logit", F.col("logits")[F.col("family")])
               .withColumn("score", F.exp("logit") / (1 + F.aggregate("logits", F.lit(0.0), lambda total, x: total + F.exp(x))))
               .withColumn("rank", F.struct(F.size(F.array_intersect("pairs", "telling")), "agreement", ~F.col("joined"),
                                             "logit", "family")))
    # Notices are alike: a family counts beside one that agrees better only if its own name is there as well.
    # What a line and the wrapped text around it both hold counts where it agrees better, or else in the line.
    # A line's families are compared with each other and with those of the text around it, and those of that text with
    # the best of each family in its lines, so that long licences take no longer than their length.
    match = F.struct("rank", "paragraph", "joined", "family", "score", "agreement", "pairs", "known", "telling")
    # Stored, as the documents would otherwise be searched anew for each use.
    best = stored(matches.groupBy(*place, "family").agg(F.max_by(match, "rank").alias("match")), "notices")
    own = best.groupBy(*place).agg(F.collect_list("match").alias("matches"))
    lines = (best.where(~F.col("joined")).groupBy("doc_id", "block", "family").agg(F.max_by("match", "match.rank").alias("match"))
             .groupBy("doc_id", "block").agg(F.collect_list("match").alias("around")).withColumn("of_joined", F.lit(True)))
    around = lines.union(own.where("joined").select("doc_id", "block", "matches", F.lit(False))).select(
        F.col("doc_id").alias("other_id"), F.col("block").alias("other_block"), "around", "of_joined")
    found = own.join(around, F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("block") == F.col("other_block"))
                     & (F.col("joined") == F.col("of_joined")), "left")
    others = F.concat("matches", F.coalesce("around", F.filter("matches", lambda _: F.lit(False))))
    kept = F.filter("matches", lambda a: ~F.exists(others, lambda b: (b["rank"] > a["rank"]) & F.when(
        b["family"] == a["family"], b["joined"] != a["joined"]).otherwise(~_named(a, b))))
    names = F.array(*map(F.lit, FAMILIES))
    return (found.select("doc_id", F.explode(kept).alias("match"))
            .groupBy("doc_id", F.col("match.paragraph").alias("paragraph"), names[F.col("match.family")].alias("license"))
            .agg(F.max("match.score").alias("score"), F.max("match.agreement").alias("agreement")))
