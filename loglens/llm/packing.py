"""Packing documents into training sequences of several lengths.

A document's tokens are cut into whole windows of the longest tier; what is
left goes to the shortest tier that holds it.  Windows are then closed from the
longest tier down: each takes documents of its own tier, its gap is filled from
shorter tiers, and the last document is cut where the window ends.  So every
window is full.  Closed windows of one tier are put together into step groups
of equal token counts, so that every training step does the same work.

Each task packs the rows of its own partition as they stream by and holds only
a bounded backlog.  What remains at its end is closed in windows of falling
powers of two, which also need no padding.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.bpe import encoder
from loglens.llm.workers import ship_package

TIERS = (512, 1024, 2048, 4096)
#: Tokens in a step group: so many windows of the longest tier's length.
STEP_WINDOWS = 8
END_OF_DOCUMENT = 2
_BACKLOG = 64 * TIERS[-1]
_WIDTH = 4  # bytes of an id

PIECES = (
    "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, sequence_length bigint, step_group bigint"
)


class Packer:
    """Packs a stream of documents; ``first_id`` starts the numbers it gives out."""

    def __init__(self, first_id: int = 0):
        self.sequence_id = self.first_id = first_id
        self.waiting = {size: deque() for size in TIERS}
        self.tokens = dict.fromkeys(TIERS, 0)
        self.closed = dict.fromkeys(TIERS, 0)
        self.pieces: list[tuple] = []

    def add(self, document, ids: bytes) -> None:
        """Takes a document, given as its ids' bytes."""
        count, longest, start = len(ids) // _WIDTH, TIERS[-1], 0
        while count - start >= longest:
            self._close(longest, [(document, start, ids[start * _WIDTH : (start + longest) * _WIDTH], count)])
            start += longest
        if start < count:
            self._wait((document, start, ids[start * _WIDTH :], count))
        if sum(self.tokens.values()) >= _BACKLOG:
            self._close_full()

    def finish(self) -> None:
        """Closes what still waits, in windows of falling powers of two."""
        self._close_full()
        left = sum(self.tokens.values())
        while left:
            size = 1 << left.bit_length() - 1
            self._fill(min(size, TIERS[-1]))
            left -= min(size, TIERS[-1])

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2]) // _WIDTH
        tier = next(size for size in TIERS if length <= size)
        self.waiting[tier].append(piece)
        self.tokens[tier] += length

    def _take(self, tier: int) -> tuple:
        piece = self.waiting[tier].popleft()
        self.tokens[tier] -= len(piece[2]) // _WIDTH
        return piece

    def _close_full(self) -> None:
        for size in reversed(TIERS):
            while self.waiting[size] and sum(n for tier, n in self.tokens.items() if tier <= size) >= size:
                self._fill(size)

    def _fill(self, size: int) -> None:
        """Closes one window of ``size`` tokens, of which at least as many wait."""
        chosen, gap = [], size
        for tier in reversed(TIERS):
            while self.waiting[tier] and len(self.waiting[tier][0][2]) <= gap * _WIDTH:
                chosen.append(self._take(tier))
                gap -= len(chosen[-1][2]) // _WIDTH
        if gap:
            document, start, ids, count = self._take(next(t for t in TIERS if self.waiting[t]))
            chosen.append((document, start, ids[: gap * _WIDTH], count))
            self._wait((document, start + gap, ids[gap * _WIDTH :], count))
        self._close(size, chosen)

    def _close(self, size: int, chosen: list[tuple]) -> None:
        tier = next(t for t in TIERS if size <= t)
        step = self.closed[tier] // (STEP_WINDOWS * TIERS[-1] // tier)
        self.closed[tier] += 1
        group = self.first_id + step * len(TIERS) + TIERS.index(tier)
        offset = 0
        for document, start, ids, count in chosen:
            length = len(ids) // _WIDTH
            self.pieces.append((document, start, length, zlib.crc32(ids), count, self.sequence_id, offset, size, group))
            offset += length
        self.sequence_id += 1


def pack_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts in the document's
    tokens, its length and checksum, and its sequence, place and step group.

    Whole texts are encoded and closed by an end-of-document id, so a NULL or
    empty text is one token.  Every token lies in exactly one piece; rows that
    share an id are packed as documents of their own.  Sequences are numbered
    by partition, so repeated tasks give the same numbers if the input's rows
    come in the same order, as from files.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = source.select("id").withColumns({c.split()[0]: F.lit(0).cast(c.split()[1]) for c in PIECES.split(", ")}).schema
    end = END_OF_DOCUMENT.to_bytes(_WIDTH, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(sent.value)
        packer = Packer(TaskContext.get().partitionId() << 33)
        kind = None

        def made() -> pa.RecordBatch:
            pieces, packer.pieces = packer.pieces, []
            columns = [pa.array([p[i] for p in pieces], pa.int64() if i else kind) for i in range(len(schema))]
            return pa.RecordBatch.from_arrays(columns, schema.names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for document, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(document, own.encode_bytes(text.as_py()) + end)
            yield made()
        if kind is not None:
            packer.finish()
            yield made()

    return source.mapInArrow(run, schema).withColumnRenamed("id", id_column)
