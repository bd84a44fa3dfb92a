"""Language-model scores against a plain computation over counted words."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from loglens.llm import backoff


def plain_scores(texts, order, least):
    """The summed log score of every text, by looking up n-grams one word at a time."""
    split = [tuple((t or "").lower().split()) for t in texts]
    grams = [[w[i : i + n] for n in range(1, order + 1) for i in range(len(w) - n + 1)] for w in split]
    times = Counter(g for found in grams for g in found)
    rows = Counter(g for found in grams for g in set(found))
    total = sum(map(len, split))

    def score(gram):
        if len(gram) == 1:
            return times[gram] / total
        return times[gram] / times[gram[:-1]] if rows[gram] >= least else backoff.BACKOFF * score(gram[1:])

    return [sum(math.log(score(w[max(0, i - order + 1) : i + 1])) for i in range(len(w))) for w in split]


@pytest.mark.parametrize(("order", "least"), [(1, 1), (2, 2), (3, 1), (3, 2)])
def test_scores_equal_a_plain_computation(spark, order, least):
    draw = random.Random(order)
    texts = [" ".join(draw.choices(["a", "B", "b", "c", "dd", "é"], k=draw.randrange(12))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    found = {r.doc_id: r for r in backoff.score_documents(docs, order, least).collect()}
    for number, expected in enumerate(plain_scores(texts, order, least)):
        assert found[number].log_score == pytest.approx(expected)
        assert found[number].n_words == len(texts[number].split())


def test_odd_documents_have_scores(odd_documents, no_documents):
    rows = backoff.score_documents(odd_documents).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == odd_documents.select("doc_id").distinct().count()
    assert [tuple(found[i])[1:] for i in (0, 1, 2)] == [(0, 0.0, None)] * 3
    assert found[3].n_words == 2  # a repeated row
    assert found[None].n_words == 4
    assert found[9].n_words == 30_000
    assert found[5].log_score == found[6].log_score
    assert backoff.score_documents(no_documents).collect() == []


def test_ngrams_are_exchanged_in_little_space(spark):
    draw = random.Random(5)
    texts = [" ".join(str(int(draw.paretovariate(0.5))) for _ in range(300)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    rows = backoff.list_ngrams(docs).collect()
    sent = sum(len(row[name]) for row in rows for name in backoff._LISTS if row[name] is not None)
    assert {row.block for row in rows} == {0}
    assert sent < 30 * sum(len(t.split()) for t in texts)  # a row for each n-gram takes some 90 bytes a word


def test_blocks_of_documents_are_counted_together(spark, monkeypatch):
    texts = ["a b c", "a b c d", "b c", "c", "", "a b a b a b"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(2)
    monkeypatch.setattr(backoff, "_BLOCK_ROWS", 4)
    found = {r.doc_id: r.log_score for r in backoff.score_documents(docs).collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(plain_scores(texts, 3, 1))
