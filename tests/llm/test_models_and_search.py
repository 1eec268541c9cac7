"""Search, page extraction, classifiers and the pipeline over small made-up rows and held-out documents."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martflow.llm import jobs, language, licenses, metric_tree, pagetext, quality
from martflow.llm.frames import stored

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(0, 0.2, 8).tolist() for i in range(1, 400)}
    vectors |= {i: vectors[5] for i in range(400, 450)}  # equal vectors tie
    odd = [(500, None), (520, [None] * 8), (540, [float("nan")] * 8), (560, [float("inf")] * 8), (None, [0.1] * 8)]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    whole = {i: np.floor(64 * np.float32(v).astype("f8")).astype(int) for i, v in vectors.items()}
    expected = set()
    for query in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:20]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = metric_tree.top_k(frame, F.col("vec_id") % 20 == 0, tree=150)
    assert set(map(tuple, found.collect())) == expected
    assert metric_tree.top_k(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_tree_search_skips_pages():
    rng = np.random.default_rng(3)
    centres = rng.integers(-60, 60, (20, 16))
    vectors = np.concatenate([centre + rng.integers(-2, 3, (100, 16)) for centre in centres])
    tree = metric_tree.MetricTree(np.arange(len(vectors)), vectors, page=50)
    for query in vectors[::97]:
        ids, scores = tree.search(query, 5)
        assert scores.tolist() == sorted((vectors @ query).tolist(), reverse=True)[:5]


def page(rng, text, menu="Home About"):
    return (f"<html><head><title>no</title><script>var a='<p>no</p>'</script></head><body><nav><a>{menu}</a></nav>"
            f"<div class='cookie-notice'>We use cookies</div><div class=top>Welcome to us</div>"
            f"<div class=body><p>{text}<p>{rng.random()} &amp; more<br>lines</div>"
            "<section id=comments><p>reader</p></section><footer>bye</footer></body></html>")


def test_main_text_drops_what_repeats_on_a_host(spark):
    rng = random.Random(6)
    rows = [(i, "https://a.example/x", page(rng, f"made  up\ntext {i}")) for i in range(30)]
    rows += [(90, "https://b.example", "<article><h1>T</h1><p>one</article><p>two"), (91, None, None), (92, "", ""),
             (93, "x", "<p" * 50), (94, "x", "a <b>b</b>c &lt;p&gt;")]
    rows += [(95, "https://c.example", "<article>same</article>")] * 3
    frame = spark.createDataFrame([(*row, 1) for row in rows], "page_id long, url string, html string, text int")
    found = {row.page_id: row.text for row in pagetext.main_text(frame).collect()}
    for i in range(30):
        first, second = found[i].split("\n")
        assert first == f"made up text {i}" and second.endswith(" & more lines")
    assert found[90] == "T\none\ntwo" and found[91] == found[92] == "" and found[94] == "a bc <p>"
    assert found[95] == "same"
    assert pagetext.main_text(frame.limit(0)).count() == 0


def test_copies_of_a_page_are_no_template(spark):
    html = "<div class=top>Welcome</div><div class=body><p>text {}</div>"
    rows = [(i, "https://a.example", html.format(i % 3)) for i in range(60)]
    rows += [(i, "https://b.example", html.format(0)) for i in range(60, 62)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row.page_id: row.text for row in pagetext.main_text(frame).collect()}
    assert found == {i: f"text {i % 3}" for i in range(60)} | {i: "Welcome\ntext 0" for i in (60, 61)}


def test_blocks_far_down_a_page_are_told_apart(spark):
    around = "".join(f"<div class='{'w-1/2 ' * 10}{'abcdefgh'[i % 8]}'>" for i in range(40))
    rows = [(i, "https://a.example", f"{around}<div class=top>Welcome</div><div class=body>text {i}</div>")
            for i in range(10)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {row.page_id: row.text for row in pagetext.main_text(frame).collect()} == {i: f"text {i}" for i in range(10)}


@pytest.mark.parametrize("wrap", ["content-sidebar-wrap", "has-sidebar", "page no-sidebar", "widget"])
def test_articles_stay_in_wrappers_named_after_other_parts(wrap):
    blocks = pagetext.page_blocks(
        f"<body><div class='{wrap}'><h1>Title</h1><main class=sidebar><article class='post category-social'><p>text</article></main>"
        "<div class=sidebar>links</div><div id=comments><article class=comment>reader</article></div></div>")
    assert [text for _, text, verdict in blocks if verdict is not False] == ["Title", "text"]
    assert pagetext.page_blocks("<div class=has-sidebar><div>text</div></div>")[0][2] is None


def test_articles_come_out_whole(spark):
    rows = jobs.page_texts(spark, FOLDER).collect()
    pages = {row.page_id: row.html for row in spark.read.parquet(f"{FOLDER}/pages.parquet").collect()}
    assert len(rows) == len(pages)
    for row in rows:
        inside = pages[row.page_id].partition("<article>")[2].partition("</article>")[0]
        # What stands in the article beside its text is noise of the kinds that are cut elsewhere, too.
        assert sum(map(str.isalpha, row.text)) <= sum(map(str.isalpha, inside))
        for paragraph in re.findall("<p>([^<>&]+)</p>", inside):
            assert " ".join(paragraph.split()) in row.text
        assert row.n_chars == len(row.text) > 0


def test_quality_on_held_out_labels(spark):
    scores = jobs.quality_scores(spark, FOLDER)
    labels = spark.read.parquet(f"{FOLDER}/labels.parquet")
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert scores.count() == spark.read.parquet(f"{FOLDER}/documents.parquet").count()
    assert sum(row.predicted == row.quality for row in rows) > 0.9 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b\n\nc 1 #")], "doc_id long, text string")
    stats = quality.document_statistics(docs)
    empty = quality.fit(stats.withColumn("label", F.lit(None).cast("int")))
    assert [row[0] for row in stats.select(quality.score(F.col("stats"), empty)).collect()] == [0.5] * 3
    one_label = quality.fit(stats.withColumn("label", F.lit(1)))
    assert all(row[0] > 0.5 for row in stats.select(quality.score(F.col("stats"), one_label)).collect())


def test_isotonic_steps_rise():
    steps, chances = quality.isotonic(np.arange(5.0), np.array([0, 3, 1, 9, 10]), np.full(5, 10))
    assert len(steps) == 4 and (np.diff(chances) > 0).all()


def test_language_on_held_out_documents(spark):
    found = jobs.document_languages(spark, FOLDER)
    rows = found.join(spark.read.parquet(f"{FOLDER}/documents.parquet"), "doc_id").where("held_out").collect()
    assert sum(row.lang == row.lang_pred for row in rows) > 0.97 * len(rows)


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "en"), ("", None), ("12 !?", "en"), ("word", "en")], "text string, lang string")
    model = language.fit(docs, sample=1_000)
    found = language.predict(docs, model).collect()
    assert [row.language.lang for row in found[:3]] == ["und"] * 3
    untrained = language.predict(docs, language.fit(docs.limit(0))).collect()
    assert {tuple(row.language) for row in untrained} == {("und", 0.0)}


def test_rare_languages_are_learned(spark):
    common = spark.range(6_000).select(F.concat(F.lit("the word of day "), "id").alias("text"), F.lit("en").alias("lang"))
    rare = spark.range(40).select(F.lit("это слово дня").alias("text"), F.lit("ru").alias("lang"))
    model = language.fit(common.union(rare), sample=60)
    assert {row.language.lang for row in language.predict(rare, model).collect()} == {"ru"}


def test_license_notices(spark):
    rng = random.Random(9)
    words = "the of under a version and this work is public license made up free text for by general".split()
    plain = [" ".join(rng.choices(words, k=20)) for _ in range(200)]
    lines = ["Licensed under the Apache License, Version 2.0.", "Released under the MIT License.",
             "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
             "(c) 2020 somebody. Licensed under CC BY-SA 4.0. All else reserved."]
    rows = [(i, f"{a}\n{b}") for i, (a, b) in enumerate(zip(plain, plain[::-1]))]
    rows += [(1000 + i, f"{plain[i]}\n{line}\n") for i, line in enumerate(lines)] + [(2000, None), (2001, ""), (None, "x")]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, license int")
    found = {row.doc_id: (row.paragraph, row.license) for row in licenses.find_notices(frame).collect()}
    assert found == {1000: (1, "Apache-2.0"), 1001: (1, "MIT"), 1002: (1, "GPL-3.0"), 1003: (1, "CC-BY-NC-4.0"),
                     1004: (1, "CC-BY-SA-4.0")}
    assert licenses.find_notices(frame.limit(0)).count() == 0


def test_every_license_of_a_paragraph_counts(spark):
    lines = {"Licensed under the MIT License or the Apache License, Version 2.0.": {"MIT", "Apache-2.0"},
             "Licensed under the GNU Lesser General Public License, version 3.": {"LGPL-3.0"},
             "This work is licensed under the GNU Affero General Public License, version 3.": {"AGPL-3.0"}}
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = [(row.doc_id, row.license) for row in licenses.find_notices(frame).collect()]
    assert sorted(found) == sorted((i, name) for i, names in enumerate(lines.values()) for name in names)


def test_license_headers_of_source_files(spark):
    header = ("# This program is free software{} you can redistribute it and/or modify\n"
              "# it under the terms of the GNU {}General Public License as published by\n"
              "# the Free Software Foundation, either version {} of the License, or\n"
              "# (at your option) any later version.\n")
    texts = [header.format(";", "", 2), header.format(":", "", 3), header.format(":", "Affero ", 3),
             header.format(":", "Lesser ", 3)]
    texts = [f"# Copyright (C) 2020 somebody\n#\n{text}\nimport os\n" for text in texts]
    texts += [text.replace("\n# ", " ") for text in texts]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((row.doc_id, row.license) for row in licenses.find_notices(frame).collect())
    assert found == list(enumerate(["GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-3.0"] * 2))


def test_short_notices_headings_and_long_lines(spark):
    """Notices as projects write them, between made-up lines."""
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
              "Public License as published by the Free\nSoftware Foundation, either version 3 of the License, or (at your "
              "option) any later version, as it stands in the file that comes with it\nand nowhere else")
    notices = {"License: MIT": "MIT", "MIT licensed.": "MIT", "SPDX-License-Identifier: BSD-2-Clause": "BSD",
               "Available under the GPLv3.": "GPL-3.0", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "GPL-3.0",
               "Apache License\nVersion 2.0, January 2004": "Apache-2.0",
               "Distributed under the terms of the MIT license, see LICENSE.": "MIT", header: "GPL-3.0"}
    rng = random.Random(3)
    words = "the of under a version and this work is public made up free text for by general terms".split()
    plain = [" ".join(rng.choices(words, k=20)) + "." for _ in range(300)]
    rows = [(i, f"{plain[i]}\n{notice}\n{plain[-i - 1]}") for i, notice in enumerate(notices)]
    rows += [(100 + i, line) for i, line in enumerate(plain)]
    # A text of very many licence lines takes no longer than its length.
    rows.append((1000, "\n".join(["Released under the MIT License and no other one"] * 6000)))
    found = [(row.doc_id, row.license) for row in licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(pair for pair in found if pair[0] < 1000) == list(enumerate(notices.values()))
    assert found.count((1000, "MIT")) == 6000


@pytest.mark.parametrize("doc_id", [1, None])
def test_licenses_without_ordinary_text(spark, doc_id):
    frame = spark.createDataFrame([(doc_id, "Released under the MIT License.")], "doc_id long, text string")
    assert [row.license for row in licenses.find_notices(frame).collect()] == ["MIT"]


def test_short_texts_stay_without_a_known_language(spark):
    rows = [(1, "Good day.", None), (2, "Ok", None), (3, "12 !?", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {row.doc_id for row in corpus_pipeline.known_languages(spark, docs, FOLDER).collect()} == {1, 2}


def test_sequences_hold_the_language_that_the_text_has(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    wrong = docs.where("lang = 'fr'").orderBy(F.length("text").desc()).first().doc_id
    # A label made wrong for the test.
    docs = docs.withColumn("lang", F.when(F.col("doc_id") == wrong, "en").otherwise(F.col("lang")))
    known = stored(corpus_pipeline.known_languages(spark, docs, FOLDER), "known")
    assert known.where(F.col("doc_id") == wrong).first().lang == "fr"
    packed = stored(corpus_pipeline.packed_sequences(spark, known, FOLDER), "packed")
    assert packed.groupBy("sequence_id").agg(F.count_distinct("lang").alias("n")).where("n != 1").count() == 0
    assert packed.select("doc_id", "lang").distinct().exceptAll(known.select("doc_id", "lang")).count() == 0
    assert packed.select("lang").distinct().count() > 1


def test_pipeline_keeps_clean_documents(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stored(stage(spark, kept, FOLDER), "kept")
        assert kept.columns == docs.columns
    assert 0.8 * docs.count() < kept.count() < docs.count()
    assert kept.select("text").distinct().count() == kept.count()
    packed = corpus_pipeline.run(spark, FOLDER)
    assert packed.select("doc_id").distinct().count() == kept.count()
