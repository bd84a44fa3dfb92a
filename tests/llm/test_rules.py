"""Measurements, failure bits, policies and ablations on made-up texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from loglens.llm import rules


def plain_measures(text):
    text = text or ""
    words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_measures_of_small_texts():
    for text in [None, "", " \n", "é ß", "a b c a b c a b", "x y z\nx y z\n\nq #1 <b>\nx y z", "a a a a", "a b c d a b c"]:
        n_words, chars, symbols, _, dup_lines, repeated, _ = rules.measure(text)
        assert (n_words, chars, symbols, dup_lines, repeated) == plain_measures(text), text


def test_ledger_policies_and_ablation(spark, odd_documents, no_documents):
    good = " ".join(f"word{i}" for i in range(60))
    texts = {1: good, 2: "few words", 3: good + " ###" * 20, 4: "same same " * 60, 5: good.upper(), 6: "## few"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    ledger = rules.ledger(docs)
    kept = lambda version: {r.doc_id for r in ledger.where(rules.passes(F.col("failed"), version)).collect()}
    assert kept("base") == {1, 3, 5}
    assert kept("2") == {1}
    assert {r.doc_id for r in rules.keep_passing(docs).collect()} == {1}
    effect = {r.rule: (r.failing, r.failing_only_this) for r in rules.ablation(ledger).collect()}
    assert effect["few_words"] == (2, 1) and effect["symbols"] == (2, 1)
    assert effect["capitals"] == (1, 1) and effect["long_words"] == (0, 0)
    assert rules.ledger(odd_documents).count() == odd_documents.count()
    assert rules.keep_passing(odd_documents).columns == odd_documents.columns
    assert rules.ledger(no_documents).count() == rules.keep_passing(no_documents).count() == 0
