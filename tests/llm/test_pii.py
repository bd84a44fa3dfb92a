"""Personal data against a plain scan, and words that give it away."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if {
                "email": lambda m, d: True,
                "ip": lambda m, d: all(int(x) <= 255 for x in m.split(".")),
                "card": lambda m, d: 12 <= len(d) <= 19 and luhn(d),
                "phone": lambda m, d: 9 <= len(d) <= 15,
            }[kind](match[0], digits):
                found.append((match.start(), place, match.end(), kind))
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def scan(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = docs.select("doc_id", pii.personal_data(docs.text).alias("found")).collect()
    return [[f"{s.kind}:{s.start}:{s.end}" for s in r.found] for r in sorted(found)]


# Made-up fragments of personal data, joined in any order.
_PARTS = st.sampled_from(["a", "b.c", "@", "x.org", "%", "+49", "+1", " ", "-", ".", "(0)", "12", "300", "0000255", "4111 1111 1111 1111", "10.0.0.1", "é", "4", "é😀"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(_PARTS, max_size=14).map("".join), min_size=60, max_size=60))
def test_spans_equal_a_plain_scan(spark, texts):
    for text, found in zip(texts, scan(spark, texts), strict=True):
        assert found == plain_spans(text), text


def test_long_runs_don_t_take_long(spark):
    texts = ["a" * 300_000, "1" * 300_000, "a." * 100_000, "x@" + "a." * 50_000 + "b", "+1" + " " * 200_000]
    assert [len(x) for x in scan(spark, texts)] == [0, 0, 0, 1, 0]


def test_long_texts_with_many_spans(spark):
    # Made-up addresses, beyond one block of spans and many blocks of text.
    text = " ".join(f"é😀 item {i} by user{i}@mail{i % 7}.example.org or +49 30 {100000 + i}" for i in range(6000))
    docs = spark.createDataFrame([(text,), ("x" * 2048,), ("a@b.c",), ("",), (None,)], "text string")
    found = docs.select("text", pii.personal_data(docs.text).alias("found"))
    rows = found.select("text", "found", pii.replace_spans(F.col("text"), F.col("found")).alias("new"), pii.blank_out(F.col("text"), F.col("found")).alias("blank")).collect()
    first = next(r for r in rows if r.text == text)
    assert [f"{s.kind}:{s.start}:{s.end}" for s in first.found] == plain_spans(text)
    assert first.new == re.sub(r"\+49 30 \d+", "<PHONE>", re.sub(r"user\d+@[a-z0-9.]+", "<EMAIL>", text))
    assert first.blank == re.sub(r"\+49 30 \d+|user\d+@[a-z0-9.]+", lambda m: " " * len(m[0]), text)
    assert {r.text: r.new for r in rows if r.text != text} == {"x" * 2048: "x" * 2048, "a@b.c": "<EMAIL>", "": "", None: None}


def test_overlapping_spans_leave_one_hole(spark):
    # Made up: a card number inside a phone number, and an address that starts in one and ends after it.
    docs = spark.createDataFrame([("call +378282246310005 now",), ("call +49 30 1234567@x.org now",)], "text string")
    found = docs.select("text", pii.personal_data(docs.text).alias("found"))
    rows = found.select(F.size("found"), pii.replace_spans(F.col("text"), F.col("found"))).collect()
    assert [tuple(r) for r in rows] == [(2, "call <PHONE> now")] * 2


def test_words_that_give_an_address_away_are_replaced(spark):
    # Made up: "Zanzibar" stands only beside one address, "garden" is everywhere.
    rows = [(i, f"case {i}{'abcdefgh'[i]} near Zanzibar garden mail p.q@example.org about item {i * 7}") for i in range(8)]
    rows += [(i, f"a garden with number {i} and nothing else") for i in range(100, 160)]
    rows += [(200, "Zanzibar alone"), (201, None), (202, ""), (3, None)]  # the last shares its id with another row
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id bigint, text string, n_chars int")
    redacted = pii.redact(docs).collect()
    assert len(redacted) == len(rows) and [r.text is None for r in redacted if r.doc_id == 3].count(True) == 1
    texts = {r.doc_id: r for r in redacted if r.text is not None or r.doc_id != 3}
    assert "<EMAIL>" in texts[3].text and "example" not in texts[3].text
    assert "Zanzibar" not in texts[3].text and "garden" in texts[3].text
    assert texts[3].n_chars == len(texts[3].text)
    assert texts[200].text == "Zanzibar alone" and texts[101].text == dict(rows)[101]
    assert texts[201].text is None and texts[202].text == ""


def test_copies_of_a_document_are_no_evidence(spark):
    rows = [(i, "our Zanzibar office, mail p.q@example.org") for i in range(30)] + [(i, f"other {i}") for i in range(30, 60)]
    found = pii.digest_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.spans.count("term") for r in found} == {0}


def test_a_signature_under_different_texts_gives_its_address_away(spark):
    # Made up: the same name and address end eight letters about different things.
    things = ["roofs", "boats", "wells", "looms", "kilns", "mills", "barns", "forges"]
    rows = [(i, f"We have seen your {x} and like them.\n\nKind regards,\nZbigniew Kowalczyk\nzk@example.org") for i, x in enumerate(things)]
    rows += [(i, f"Thank you for letter {i}.\n\nKind regards") for i in range(100, 160)]
    texts = {r.doc_id: r.text for r in pii.redact(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for i, x in enumerate(things):
        assert "Zbigniew" not in texts[i] and "Kowalczyk" not in texts[i] and "<EMAIL>" in texts[i]
        assert x in texts[i] and "Kind regards" in texts[i]
    assert texts[100] == dict(rows)[100]


def test_many_addresses_in_the_same_documents(spark):
    # Made up: forty lists of the same 400 addresses, under a heading that stands only there.
    addresses = " ".join(f"user{i}@example.org" for i in range(400))
    rows = [(i, f"Zanzibar branch report {i} common {addresses}") for i in range(40)] + [(i, f"common text {i}") for i in range(100, 300)]
    texts = {r.doc_id: r.text for r in pii.redact(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for i in range(40):
        assert "Zanzibar" not in texts[i] and "common" in texts[i] and texts[i].count("<EMAIL>") == 400
    assert texts[100] == "common text 100"


def test_an_address_in_every_document_tells_nothing(spark):
    rows = [(i, f"Zanzibar {i} p.q@example.org") for i in range(20)]
    found = pii.digest_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [r.spans.count(":") for r in found] == [2] * 20


def test_copies_with_other_addresses_are_no_evidence(spark):
    # Made up: one letter, whose second address has another length in each copy.
    rows = [(i, f"our Zanzibar office, mail p.q@example.org or {'x' * (i + 1)}@example.org") for i in range(30)]
    rows += [(i, f"other {i}") for i in range(30, 60)]
    found = pii.digest_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.spans.count("term") for r in found} == {0}


def test_documents(odd_documents, no_documents):
    rows = pii.digest_spans(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows if r.doc_id == 8] == [(1, 1, 1, 1)]
    assert pii.redact(odd_documents).columns == odd_documents.columns
    assert pii.digest_spans(no_documents).count() == 0
