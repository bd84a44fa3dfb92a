"""Metadata and plain-text records derived from archived web responses.

Each WARC ``response`` record gives two more: a ``conversion`` record with the
page's plain text, and a ``metadata`` record that keeps the response's own
headers, those of the server, its digests, title and links.  Both name the
response in ``WARC-Refers-To``, and the metadata record names the conversion.
Record identifiers are computed from the response's, so that a job that is run
again, whole or in part, writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.workers import map_texts

_FIELDS = ["record_type", "record_id", "refers_to", "target_uri", "digest", "record", "problem"]
_TYPES = [pa.binary() if name == "record" else pa.string() for name in _FIELDS]
_DERIVED = pa.list_(pa.struct(list(zip(_FIELDS, _TYPES, strict=True))))

# Each pattern runs on to the end of the page when its end is missing, so that
# no page is searched again and again.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<hidden>script|style|noscript|template|title)\b.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|</?(?P<tag>[a-z][a-z0-9]*)(?>[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_INFLATED = frozenset(("gzip", "x-gzip", "deflate"))
_META_CHARSET = re.compile(rb"<meta\b[^>]*\bcharset\s*=\s*[\"']?\s*([\w-]+)", re.IGNORECASE)
#: Types that hold text; a response that names no type counts as a page.
_TEXT_TYPE = re.compile(r"\s*(?:text/|application/(?:\S*\+)?(?:xml|xhtml|json|javascript|ecmascript)\b|\Z)|.*html", re.IGNORECASE)
_TITLE = re.compile(r"<title\b[^>]*(?:>|\Z)(.*?)(?:</title|\Z)", re.IGNORECASE | re.DOTALL)
_LINK = re.compile(r"\shref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.IGNORECASE)


def read_page(page: str) -> tuple[str, list[str]]:
    """The visible text of an HTML page, one line for each block, without
    blank lines or repeated blanks; and the targets of its links."""
    links = []

    def replaced(markup: re.Match) -> str:
        tag = (markup["tag"] or "").lower()
        if tag == "a" and (link := _LINK.search(markup[0])):
            links.append(html.unescape(link[1] or link[2] or link[3] or ""))
        return "" if tag in _INLINE else "\0"

    text = _MARKUP.sub(replaced, re.sub(r"[\s\0]+", " ", page))
    lines = (" ".join(html.unescape(line).split()) for line in text.split("\0"))
    return "\n".join(line for line in lines if line), links


def parse_headers(head: bytes) -> tuple[str, list[tuple[str, str]]]:
    """The first line of a header block and its fields in order; folded lines
    belong to the field before them."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines() or [""]
    pairs = (line.partition(":") for line in lines if ":" in line)
    return first, [(name.strip(), value.strip()) for name, _, value in pairs]


def _value(headers: list[tuple[str, str]], name: str) -> str | None:
    return next((value for key, value in headers if key.lower() == name), None)


def sha1_digest(data: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A WARC record; headers without a value are left out."""
    fields = [*headers, ("WARC-Block-Digest", sha1_digest(block)), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0 and (size := int(body[at:end].split(b";")[0], 16)):
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts)


def _codings(headers: list[tuple[str, str]]) -> list[str]:
    """The content codings of a response body, in the order in which they were applied."""
    named = (coding.strip() for coding in (_value(headers, "content-encoding") or "").lower().split(","))
    return [coding for coding in named if coding not in ("", "identity")]


def _inflated(body: bytes, coding: str) -> bytes:
    """The body without a compression; all members of a gzip body, one after another."""
    parts = []
    while body and (not parts or body[:2] == b"\x1f\x8b"):
        member = zlib.decompressobj(47)
        try:
            parts.append(member.decompress(body))
        except zlib.error:
            if parts or coding != "deflate":
                raise
            return zlib.decompressobj(-15).decompress(body)  # many servers leave out the zlib header
        body = member.unused_data
    return b"".join(parts)


def _page(headers: list[tuple[str, str]], body: bytes) -> str:
    """The text that a response body holds, after its transfer and content
    codings; a compressed body that was cut off gives the text up to there."""
    if (_value(headers, "transfer-encoding") or "").lower() == "chunked":
        body = _unchunked(body)
    for coding in reversed(_codings(headers)):
        body = _inflated(body, coding)
    named = re.search(r"charset=[\"']?([\w-]+)", _value(headers, "content-type") or "", re.IGNORECASE)
    charset = named[1] if named else "utf-8"
    if not named and (own := _META_CHARSET.search(body, 0, 4096)):
        charset = own[1].decode()
    try:
        return body.decode(charset, "replace")
    except LookupError:  # a charset that nobody knows
        return body.decode("utf-8", "replace")


def derive(record: bytes | None) -> list[dict]:
    """The metadata and conversion records of one response record.

    Records of other types give none.  A record that is missing, cut off or
    otherwise damaged gives one entry that only names the ``problem``.  A body
    in a content coding that cannot be undone here gives its metadata record,
    with the ``problem``, and no conversion; so does, without a problem, a body
    whose type holds no text, such as an image.
    """
    head, parted, rest = (record or b"").partition(b"\r\n\r\n")
    version, source = parse_headers(head)
    if not version.startswith("WARC/") or not parted:
        return [{"problem": "not a WARC record"}]
    if _value(source, "warc-type") != "response":
        return []
    source_id, length = _value(source, "warc-record-id"), _value(source, "content-length") or ""
    problem = {"refers_to": source_id, "target_uri": _value(source, "warc-target-uri")}
    if not source_id or not re.fullmatch("[0-9]+", length) or len(rest) < int(length):
        return [problem | {"problem": "no identifier, or cut off"}]
    block = rest[: int(length)]
    http_head, _, body = block.partition(b"\r\n\r\n")
    status, http = parse_headers(http_head)
    unknown = [coding for coding in _codings(http) if coding not in _INFLATED]
    has_text = not unknown and bool(_TEXT_TYPE.match(_value(http, "content-type") or ""))
    try:
        page = _page(http, body) if has_text else ""
    except (ValueError, zlib.error):
        return [problem | {"problem": "damaged body"}]

    is_html = "html" in (_value(http, "content-type") or "html").lower()
    text, links = read_page(page) if is_html else (page, [])
    title = _TITLE.search(page) if is_html else None
    text_id, about_id = (f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id}').urn}>" for kind in ("conversion", "metadata"))
    about = {
        "warc_headers": source,
        "http_status": status,
        "http_headers": http,
        "payload_digest": sha1_digest(body),
        "payload_digest_matches": None if (said := _value(source, "warc-payload-digest")) is None else said == sha1_digest(body),
        "conversion": text_id if has_text else None,
        "title": " ".join(html.unescape(title[1]).split()) if title else None,
        "links": links if has_text else None,
    }
    if unknown:
        problem["problem"] = f"unknown content coding: {', '.join(unknown)}"
    derived = []
    for kind, own_id, content_type, content in (
        ("metadata", about_id, "application/json", json.dumps(about, ensure_ascii=False).encode("utf-8", "replace")),
        ("conversion", text_id, "text/plain; charset=utf-8", text.encode("utf-8", "replace")),
    ):
        if not has_text and kind == "conversion":
            continue
        headers = [
            ("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Refers-To", source_id),
            ("WARC-Target-URI", problem["target_uri"]), ("WARC-Date", _value(source, "warc-date")), ("Content-Type", content_type),
        ]
        derived.append(problem | {"record_type": kind, "record_id": own_id, "digest": sha1_digest(content), "record": write_record(headers, content)})
    return derived


def derive_records(responses: DataFrame, id_column: str, record_column: str = "record") -> DataFrame:
    """The records derived from each WARC record in ``record_column``.

    Two rows for each response (see ``derive``): the id, ``record_type``,
    ``record_id``, ``refers_to``, ``target_uri``, ``digest`` of the content,
    the whole ``record`` and ``problem``, which is NULL.  A NULL or damaged
    record gives one row with its ``problem``, as does a body in an unknown
    content coding, with its metadata record; other record types give none.
    Repeated rows give repeated records, with the same identifiers.  Other
    columns are left behind.  No rows are moved between tasks.
    """
    source = responses.select(F.col(id_column).alias("id"), F.col(record_column).alias("source"))
    fields = ", ".join(f"{name}: {'binary' if name == 'record' else 'string'}" for name in _FIELDS)

    def compute(records: pa.Array) -> list[pa.Array]:
        return [pa.array([derive(r.as_py()) for r in records], _DERIVED)]

    derived = map_texts(source, "source", ["id"], f"derived array<struct<{fields}>>", compute)
    return derived.select(F.col("id").alias(id_column), F.inline("derived"))
