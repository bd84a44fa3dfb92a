"""Held-out accuracy of the learned score, and its odd cases."""

from __future__ import annotations

import numpy as np
from conftest import data_dir
from pyspark.sql import functions as F

from loglens.llm import quality, queries


def test_held_out_accuracy(spark):
    folder = f"{data_dir()}/sf0.1"
    scored = queries.quality_scores(spark, folder).where("held_out").join(queries.table(spark, folder, "labels"), "doc_id")
    rows = scored.select("score", "quality", "predicted").collect()
    assert len(rows) > 500
    assert sum(r.predicted == r.quality for r in rows) > 0.98 * len(rows)
    good, poor = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum(g > p for g in good for p in poor) > 0.99 * len(good) * len(poor)


def test_odd_documents(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(5, 1), (8, 1), (9, 0), (7, None), (None, 1)], "doc_id bigint, quality int")
    model = quality.fit(odd_documents, labels)
    rows = quality.score_documents(odd_documents, model, ["doc_id"]).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality.keep_good(odd_documents, model).columns == odd_documents.columns
    assert quality.keep_good(no_documents, model).count() == 0
    unlabelled = quality.fit(odd_documents, labels.limit(0))
    assert {r.score for r in quality.score_documents(odd_documents, unlabelled, ["doc_id"]).collect()} == {0.5}


def test_held_out_is_decided_by_the_id(spark):
    import zlib

    rows = spark.range(50).select("id", quality.is_held_out(F.col("id")).alias("held")).collect()
    assert all(r.held == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in rows)


def test_repeated_rows_count_once(spark):
    texts = {i: f"a calm sentence about subject {i}, told in plain words" if i % 2 else "BUY !!! $$$ NOW NOW NOW " * (i + 1) for i in range(12)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in texts], "doc_id bigint, quality int")
    copies = spark.range(50).select()
    once, often = quality.fit(docs, labels), quality.fit(docs.crossJoin(copies), labels.crossJoin(copies))
    assert (once.weights == often.weights).all() and (once.knots == often.knots).all()


def test_shuffled_letters_score_low(spark):
    folder = f"{data_dir()}/sf0.1"
    docs, labels = (queries.table(spark, folder, name) for name in ("documents", "labels"))
    model = quality.fit(docs, labels)
    good = docs.join(labels.where("quality = 1"), "doc_id").where(quality.is_held_out(F.col("doc_id")) & (F.size(F.split("text", " ")) >= 50))
    texts = [r.text for r in good.select("text").collect()]
    kept, shuffled = (
        sum(model.score(np.array([quality.features(t) for t in some])) >= quality.THRESHOLD) for some in (texts, map(quality.shuffle_letters, texts))
    )
    assert kept > 0.99 * len(texts) and shuffled < 0.05 * len(texts)


def test_shuffled_letters_stay_in_their_words():
    text = "straße  one\ntwo three 𝄞clef\t" * 3
    shuffled = quality.shuffle_letters(text)
    assert shuffled != text and shuffled == quality.shuffle_letters(text)
    assert [sorted(w) for w in shuffled.split()] == [sorted(w) for w in text.split()]
    assert [c.isspace() for c in shuffled] == [c.isspace() for c in text]
    assert quality.shuffle_letters(None) == quality.shuffle_letters("") == ""
