"""Aligning the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes.  Where a token of each ends at one
place, the text is cut; the tokens between two cuts form a group, which is the
smallest unit that can be carried from one vocabulary to the other.  Inside a
group two tokens are linked when they share bytes.  A link's count is how many
documents of the corpus hold it: the links with the highest count show what a
token of the one vocabulary usually is in the other.

A very long document is cut into ranges of bytes that several tasks align at
once.  What a range makes of its tokens is a fragment: groups that are closed on
both sides, an open head before its first cut and an open tail behind its last.
The tail of one fragment and the head of the next form a group, so two
neighbours make one fragment again, and it does not matter which neighbours are
put together first.  Fragments are joined in a tree until one is left.

Counts come back to the documents by blocks.  A block of documents lists each
of its different links once, asks for their counts, and looks up all its links
in the reply: what is sent grows with the different links of a block, not with
all links of all documents.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.llm import pieces
from loglens.llm.bpe import byte_characters
from loglens.llm.workers import ship_package, stored

#: Bytes of a text that one task aligns; longer texts are spread over tasks.
RANGE = 1 << 16
#: Neighbouring fragments that are joined at once.
JOINED = 8
#: Links in a block of documents, but for one longer document.
BLOCK_LINKS = 500_000
#: How byte-level vocabularies split a text before they encode it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.empty(0, np.int64)
_COUNTS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
_BLOCKS = f"block bigint, {_COUNTS}, groups string, places array<int>, links array<bigint>, documents array<int>"


@dataclass
class Closed:
    """Whole groups: their tokens in writing, their links, and how many tokens
    of both vocabularies and how many groups there are."""

    written: str
    links: np.ndarray
    counts: np.ndarray


@dataclass
class Fragment:
    """A stretch of both sequences.  ``head`` and ``tail`` hold the ids of both
    that are not between two cuts; a stretch without any cut is all head."""

    head: tuple[np.ndarray, np.ndarray]
    closed: Closed | None = None
    tail: tuple[np.ndarray, np.ndarray] = (_NONE, _NONE)


class Aligner:
    """Encodes texts with both vocabularies and aligns the tokens."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        byte_of = {c: b for b, c in byte_characters().items()}
        stored_ids = json.loads(byte_vocabulary)
        special = {t["content"] for t in stored_ids["added_tokens"]}
        tokens = {bytes(map(byte_of.__getitem__, t)): i for t, i in stored_ids["model"]["vocab"].items() if t not in special}
        self.bytewise = tiktoken.Encoding("stored", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.piecewise = pieces.encoder(piece_model)
        sizes_a = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, i in tokens.items():
            sizes_a[i] = len(token)
        self.sizes = sizes_a, np.array([len(p) for p in self.piecewise.bytes_of])
        # What is written for an id, inside its part of a group and at the end of it.
        self.written = [f"{i}{mark}" for sizes, marks in zip(self.sizes, (",|", ",;"), strict=True) for mark in marks for i in range(len(sizes))]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both vocabularies; none for a text that either changes."""
        if text:
            spaced = " " + text
            a, b = self.bytewise.encode_ordinary(spaced), self.piecewise.encode(text)[0]
            data = spaced.encode()
            if self.bytewise.decode_bytes(a) == data and b"".join(map(self.piecewise.bytes_of.__getitem__, b.tolist())) == data:
                return np.array(a, np.int64), b.astype(np.int64)
        return _NONE, _NONE

    def align(self, a: np.ndarray, b: np.ndarray) -> Closed:
        """The groups of two sequences which begin and end at the same places."""
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        until_a, until_b = np.searchsorted(ends_a, cuts) + 1, np.searchsorted(ends_b, cuts) + 1
        # Each stretch between two ends of any kind belongs to one token of each.
        every = np.union1d(ends_a, ends_b)
        links = (a[np.searchsorted(ends_a, every)] << 32) | b[np.searchsorted(ends_b, every)]

        width_a, width_b = map(len, self.sizes)
        marked_a, marked_b = a.copy(), b + 2 * width_a
        marked_a[until_a - 1] += width_a
        marked_b[until_b - 1] += width_b
        in_order = np.empty(len(a) + len(b), np.int64)
        in_order[np.arange(len(a)) + np.append(0, until_b)[np.searchsorted(cuts, ends_a)]] = marked_a
        in_order[np.arange(len(b)) + until_a[np.searchsorted(cuts, ends_b)]] = marked_b
        return Closed("".join(map(self.written.__getitem__, in_order.tolist())), links, np.array([len(a), len(b), len(cuts)]))

    def fragment(self, a: np.ndarray, b: np.ndarray, start_a: int, start_b: int) -> Fragment:
        """The fragment of the tokens that end in one range; their first ones start at these bytes."""
        ends_a, ends_b = start_a + np.cumsum(self.sizes[0][a]), start_b + np.cumsum(self.sizes[1][b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        if not len(cuts):
            return Fragment((a, b))
        (i, k), (j, m) = (np.searchsorted(ends, cuts[[0, -1]]) + 1 for ends in (ends_a, ends_b))
        return Fragment((a[:i], b[:j]), self.align(a[i:k], b[j:m]), (a[k:], b[m:]))

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring stretches."""
        before = left.head if left.closed is None else left.tail
        middle = tuple(np.concatenate(x) for x in zip(before, right.head, strict=True))
        if left.closed is None:
            return Fragment(middle, right.closed, right.tail)
        if right.closed is None:
            return Fragment(left.head, left.closed, middle)
        return Fragment(left.head, _together([left.closed, self.align(*middle), right.closed]), right.tail)

    def finish(self, whole: Fragment) -> Closed:
        """The groups of a whole document, whose beginning and end are cuts."""
        return _together([self.align(*whole.head), *([whole.closed] if whole.closed else [])])


def _together(parts: list[Closed]) -> Closed:
    return Closed("".join([p.written for p in parts]), np.concatenate([p.links for p in parts]), sum(p.counts for p in parts))


@lru_cache(maxsize=2)
def aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    """The aligner of two vocabulary files, made once in each worker."""
    return Aligner(byte_vocabulary, piece_model)


def _in_blocks(aligned: Iterable[tuple[object, Closed]], id_type: pa.DataType, digest: bool) -> Iterator[pa.RecordBatch]:
    """Rows of aligned documents.  ``places`` are a document's links by their
    place in the list of its block, sorted, as steps from one to the next; the
    first row of a block has that list, and how many of its documents hold each."""
    names = ["id", *(c.split()[0] for c in _BLOCKS.split(", "))]

    def block(number: int, rows: list[tuple[object, str, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        links, documents = np.unique(np.concatenate([np.unique(own) for *_, own in rows]), return_counts=True)
        places = [np.diff(np.sort(np.searchsorted(links, own)), prepend=0).astype(np.int32) for *_, own in rows]
        counts = np.array([[*counts, len(own)] for _, _, counts, own in rows])
        once = [None] * (len(rows) - 1)
        columns = [
            pa.array([document for document, *_ in rows], id_type),
            pa.array([number] * len(rows), pa.int64()),
            *map(pa.array, counts.T),
            pa.array([groups for _, groups, _, _ in rows], pa.string()),
            pa.array(places, pa.list_(pa.int32())),
            pa.array([links, *once], pa.list_(pa.int64())),
            pa.array([documents, *once], pa.list_(pa.int32())),
        ]
        return pa.RecordBatch.from_arrays(columns, names)

    number, rows, waiting = TaskContext.get().partitionId() << 32, [], 0
    for document, closed in aligned:
        groups = closed.written[:-1]
        rows.append((document, sha256(groups.encode()).hexdigest() if groups and digest else groups, closed.counts, closed.links))
        waiting += len(closed.links) + 100
        if waiting >= BLOCK_LINKS:
            yield block(number, rows)
            number, rows, waiting = number + 1, [], 0
    if rows:
        yield block(number, rows)


def _align_whole(docs: DataFrame, sent: Broadcast, schema: StructType, digest: bool) -> DataFrame:
    """Aligns documents in the tasks that read them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*sent.value)
        for first in batches:
            rows = (
                (document, own.align(*own.encode(text.as_py())))
                for batch in chain([first], batches)
                for document, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
            )
            yield from _in_blocks(rows, first.schema.field(0).type, digest)

    return docs.mapInArrow(run, schema)


def _align_ranges(docs: DataFrame, sent: Broadcast, schema: StructType, digest: bool) -> DataFrame:
    """Aligns documents range by range, each range in a task of its own."""
    key = ["id", "document", "part"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number = aligner(*sent.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                number += 1
                tokens = own.encode(text.as_py())
                ends = [np.append(0, np.cumsum(sizes[ids])) for sizes, ids in zip(own.sizes, tokens, strict=True)]
                inner = np.arange(RANGE, int(ends[0][-1]), RANGE)
                limits = [np.searchsorted(e[1:], inner, "right") for e in ends]
                parts = len(inner) + 1
                columns = [
                    batch.column(0).take(pa.array([row] * parts)), pa.array([number] * parts), pa.array(range(parts)),
                    *(pa.array(np.split(ids, limit), pa.list_(pa.int64())) for ids, limit in zip(tokens, limits, strict=True)),
                    *(pa.array(np.append(0, e[limit])) for e, limit in zip(ends, limits, strict=True)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [*key, "a", "b", "start_a", "start_b"])

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*sent.value)
        for batch in batches:
            ranges = zip(*(batch.column(name).to_pylist() for name in ("a", "b", "start_a", "start_b")), strict=True)
            made = [pickle.dumps(own.fragment(np.array(a, np.int64), np.array(b, np.int64), *starts)) for a, b, *starts in ranges]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(made, pa.binary())], [*key, "fragment"])

    def join(table: pa.Table) -> pa.Table:
        own, rows = aligner(*sent.value), table.sort_by("part")
        joined = reduce(own.join, map(pickle.loads, rows["fragment"].to_pylist()))
        part = pa.array([rows["part"][0].as_py() // JOINED])
        return pa.table([rows["id"][:1], rows["document"][:1], part, pa.array([pickle.dumps(joined)], pa.binary())], [*key, "fragment"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*sent.value)
        for first in batches:
            rows = (
                (document, own.finish(pickle.loads(fragment)))
                for batch in chain([first], batches)
                for document, fragment in zip(batch.column("id").to_pylist(), batch.column("fragment").to_pylist(), strict=True)
            )
            yield from _in_blocks(rows, first.schema.field(0).type, digest)

    named = f"id {schema['id'].dataType.simpleString()}, document bigint, part bigint"
    ranges = stored(docs.mapInArrow(cut, f"{named}, a array<bigint>, b array<bigint>, start_a bigint, start_b bigint"), "ranges")
    fragments = ranges.repartition("document", "part").mapInArrow(make, f"{named}, fragment binary")
    last = ranges.agg(F.max("part")).first()[0] or 0
    while last:
        fragments = fragments.groupBy("document", (F.col("part") / JOINED).cast("bigint")).applyInArrow(join, f"{named}, fragment binary")
        last //= JOINED
    # Stored first: in one stage, joining and finishing would keep two Python workers for every task.
    return stored(fragments, "fragments").mapInArrow(finish, schema)


def align_documents(
    docs: DataFrame, byte_vocabulary: str, piece_model: bytes, digest: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Aligns the tokens of every whole text; one row per input row.

    ``byte_vocabulary`` is the text of a byte-level ``tokenizers`` file (its
    tokens are "A"; a blank is put before the text), ``piece_model`` the bytes of
    a SentencePiece model ("B", which puts that blank itself).

    Returns the id, the numbers of tokens (``n_a``, ``n_b``), groups and links,
    ``groups`` as ``a1,a2|b1;a3|b2`` (with ``digest``, its SHA-256 digest), and
    over all links of the document ``count_sum``, the sum of their counts, and
    ``n_best``, how many have the highest count of all links of their A token.

    NULL and empty texts, and texts that a vocabulary can't give back, have no
    tokens: all numbers are 0 and ``groups`` is empty.  Repeated rows, and rows
    that share an id or have none, are documents of their own.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_model))
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = StructType([source.schema["id"], *StructType.fromDDL(_BLOCKS).fields])
    is_long = F.coalesce(F.octet_length("text") > RANGE, F.lit(False))
    aligned = stored(
        _align_whole(source.where(~is_long), sent, schema, digest).unionByName(_align_ranges(source.where(is_long), sent, schema, digest)), "aligned"
    )

    asked = aligned.where("links IS NOT NULL").select("block", F.inline(F.arrays_zip("links", "documents"))).withColumnRenamed("links", "link")
    counts = stored(asked.groupBy("link").agg(F.sum("documents").alias("count")), "link_counts")
    # One row for each token of A: no more than its vocabulary has.
    most = counts.groupBy(F.shiftright("link", 32).alias("a")).agg(F.max("count").alias("most"))
    told = asked.join(counts, "link").withColumn("a", F.shiftright("link", 32)).join(F.broadcast(most), "a")
    reply = told.select(F.col("block").alias("of_block"), "link", "count", (F.col("count") == F.col("most")).alias("is_best"))

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups"]

    def look_up(documents: pa.Table, links: pa.Table) -> pa.Table:
        links = links.sort_by("link")
        counts, best = links["count"].to_numpy(), links["is_best"].to_numpy().astype(np.int64)
        places = [np.cumsum(p.values.to_numpy()) for p in documents["places"]]
        sums = [pa.array([int(values[p].sum()) for p in places], pa.int64()) for values in (best, counts)]
        return pa.table([*(documents[name] for name in names), *sums], [*names, "n_best", "count_sum"])

    returned = StructType([*(schema[name] for name in names), *StructType.fromDDL("n_best bigint, count_sum bigint").fields])
    looked_up = aligned.select("block", *names, "places").groupBy("block").cogroup(reply.groupBy("of_block")).applyInArrow(look_up, returned)
    return looked_up.select(F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
