"""Records derived from made-up archived responses."""

from __future__ import annotations

import gzip
import json
import time
import zlib

from loglens.llm import warc

PAGE = (
    "<!DOCTYPE html><html><head><title>A &amp; B</title><style>p{}</style><script>var t='</p>';</script></head>"
    "<body><!-- no --><h1>Head</h1><p title='a>b'>One <b>t</b>wo &lt;3\n three<br>1 < 2<p>é <a class=x href=\"/a?b=1&amp;c\">link</a></body>"
)
ID = "<urn:uuid:00000000-0000-0000-0000-000000000001>"


def response(body: bytes, http: str = "Content-Type: text/html; charset=utf-8", kind: str = "response", digest: str | None = None) -> bytes:
    headers = [
        ("WARC-Type", kind), ("WARC-Record-ID", ID), ("WARC-Target-URI", "http://example.org/"),
        ("WARC-Date", "2026-03-02T00:00:00Z"), ("WARC-Payload-Digest", digest),
    ]
    return warc.write_record(headers, f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body)


def parsed(record: bytes):
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(warc.parse_headers(head)[1])
    block = rest[: int(headers["Content-Length"])]
    assert rest[len(block) :] == b"\r\n\r\n"
    assert headers["WARC-Block-Digest"] == warc.sha1_digest(block)
    return headers, block


def test_records_are_linked_and_whole():
    body = PAGE.encode()
    about, text = warc.derive(response(body, digest=warc.sha1_digest(body)))
    headers, block = parsed(text["record"])
    assert (headers["WARC-Type"], headers["WARC-Refers-To"], headers["WARC-Date"]) == ("conversion", ID, "2026-03-02T00:00:00Z")
    assert block.decode() == "Head\nOne two <3 three\n1 < 2\né link"
    headers, block = parsed(about["record"])
    assert (headers["WARC-Type"], headers["WARC-Refers-To"]) == ("metadata", ID)
    kept = json.loads(block)
    assert kept["conversion"] == text["record_id"] != about["record_id"]
    assert ["WARC-Record-ID", ID] in kept["warc_headers"]
    assert kept["http_headers"] == [["Content-Type", "text/html; charset=utf-8"]]
    assert (kept["title"], kept["links"], kept["payload_digest_matches"]) == ("A & B", ["/a?b=1&c"], True)


def test_codings_are_undone():
    def text(body, http):
        return parsed(warc.derive(response(body, http))[1]["record"])[1].decode()

    assert text(gzip.compress(b"<p>hi"), "Content-Encoding: gzip") == "hi"
    assert text(b"3\r\n<p>\r\n2;x\r\nhi\r\n0\r\n\r\n", "Transfer-Encoding: chunked") == "hi"
    assert text("é".encode("latin-1"), "Content-Type: text/html; charset=latin-1") == "é"
    assert text(b"a <b> c", "Content-Type: text/plain; charset=nobody-knows") == "a <b> c"


def test_all_members_of_a_body_and_the_charset_of_the_page_count():
    def text(body, http):
        return parsed(warc.derive(response(body, http))[1]["record"])[1].decode()

    assert text(gzip.compress(b"<p>one ") + gzip.compress(b"two"), "Content-Encoding: gzip") == "one two"
    for meta in ('<meta charset="windows-1251">', '<META http-equiv=Content-Type content="text/html; charset=windows-1251">'):
        page = f"<html><head>{meta}</head><p>Привет"
        assert text(page.encode("windows-1251"), "Content-Type: text/html") == "Привет"
        assert text(page.encode(), "Content-Type: text/html; charset=utf-8") == "Привет"


def test_types_without_text_have_no_conversion():
    for kind in ("image/png", "application/octet-stream", "video/mp4"):
        (about,) = warc.derive(response(b"\x89PNG\xff\xfe", f"Content-Type: {kind}"))
        assert (about["record_type"], about.get("problem")) == ("metadata", None)
        kept = json.loads(parsed(about["record"])[1])
        assert (kept["conversion"], kept["links"]) == (None, None)
    for kind in ("text/plain", "application/xhtml+xml", "application/json"):
        assert len(warc.derive(response(b"text", f"Content-Type: {kind}"))) == 2


def test_deflate_without_a_header_and_unknown_codings():
    packer = zlib.compressobj(wbits=-15)
    raw = packer.compress(b"<p>hi") + packer.flush()
    for body, coding in ((raw, "deflate"), (zlib.compress(b"<p>hi"), "deflate"), (gzip.compress(raw), "deflate, gzip")):
        assert parsed(warc.derive(response(body, f"Content-Encoding: {coding}"))[1]["record"])[1] == b"hi"
    (about,) = warc.derive(response(b"\x0b\x02\x80<p>hi\x03", "Content-Encoding: br"))  # made up, not read as Brotli
    assert (about["record_type"], about["problem"]) == ("metadata", "unknown content coding: br")
    kept = json.loads(parsed(about["record"])[1])
    assert ["Content-Encoding", "br"] in kept["http_headers"] and kept["conversion"] is None


def test_damaged_and_other_records(spark):
    good = response(b"<p>x")
    rows = [(1, None, 0), (2, b"", 0), (3, good[:-20], 0), (4, response(b"", kind="request"), 0), (5, response(b"not compressed", "Content-Encoding: gzip"), 0)]
    rows += [(6, response(b""), 0), (7, good, 0), (7, good, 0), (None, good, 0)]
    records = spark.createDataFrame(rows, "page bigint, record binary, problem int")
    found = [(r.page, r.record_type, r.problem) for r in warc.derive_records(records, "page").collect()]
    both = ["conversion", "metadata"]
    assert {p for p, _, problem in found if problem} == {1, 2, 3, 5}
    assert sorted(t for p, t, _ in found if p == 6) == both
    assert sorted(t for p, t, _ in found if p == 7) == sorted(both * 2)
    assert sorted(t for p, t, _ in found if p is None) == both
    assert warc.derive_records(records.limit(0), "page").collect() == []


def test_unclosed_markup_takes_linear_time():
    began = time.perf_counter()
    for part in ("<script>", "<!--", "<a ", "<a href=\"", "<a href='x", "<title>", "<title ", "<a href ", "<p =", "<", "</", "<!"):
        warc.derive(response((part * 40_000).encode()))
    assert time.perf_counter() - began < 20
