"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it; documents whose fingerprints differ in few bits are alike.

Candidates come from masked fingerprints.  The 64 bits are dealt to
``2^(radius + 1) - 1`` groups, numbered from 1, and there is a table for each
number ``v`` of that range, whose mask holds the groups with an odd number of
bits in common with ``v``.  For any ``radius`` bits some ``v`` has an even
number in common with all their groups, so that table's mask leaves them all
out and every pair within the radius meets there: no pair is missed by chance.

Fingerprints that meet another one are then linked exactly.  Two fingerprints
within two bits of each other are both within one bit of some third value, so
each candidate is listed under itself and its 64 one-bit neighbours, and what
is listed together is linked to the smallest: at most 65 rows a fingerprint,
never all pairs of a large group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.workers import map_texts, stored

SHINGLE_WORDS = 3
RADIUS = 2
_SEED = 42
_AT_ONCE = 1 << 16  # hashes whose bits are spread out at a time


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, _SEED)]
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[: len(words) - shingle_words + 1].tolist()
        hashes = [xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist(), strict=True)]
    spread = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(spread), _AT_ONCE):
        counts += np.unpackbits(spread[at : at + _AT_ONCE], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int, width: int = 64) -> list[int]:
    """Masks of which, for any ``radius`` bits, at least one leaves them all out."""
    groups = 2 ** (radius + 1) - 1
    return [
        sum(1 << bit for bit in range(width) if ((bit % groups + 1) & v).bit_count() % 2)
        for v in range(1, groups + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _meeting(fingerprints: DataFrame, keys: list) -> DataFrame:
    """(``fp``, ``least``) for each key that several fingerprints share: the
    fingerprint and the smallest one under that key."""
    listed = fingerprints.select("fp", F.explode(F.array(*keys)).alias("key"))
    shared = listed.groupBy("key").agg(F.min("fp").alias("least"), F.max("fp").alias("most")).where("least != most")
    return listed.join(shared.drop("most"), "key").select("fp", "least")


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (``fp``, ``least``) that connect all distinct fingerprints in
    column ``fp`` which differ in at most two bits."""
    tables = [
        F.struct(F.lit(number).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("masked"))
        for number, mask in enumerate(covering_masks(RADIUS))
    ]
    candidates = stored(_meeting(fingerprints, tables).select("fp").distinct(), "candidates")
    near = [F.col("fp"), *(F.col("fp").bitwiseXOR(F.lit(_signed(1 << bit))) for bit in range(64))]
    return _meeting(candidates, near).where("fp != least").distinct()


def _fingerprints(rows: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``fp``, the fingerprint of column ``text``."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([_signed(fingerprint(t.as_py())) for t in texts], pa.int64())]

    return stored(map_texts(rows, "text", keep, "fp bigint", compute), "fingerprints")


def _grouped(marked: DataFrame) -> DataFrame:
    """Per distinct fingerprint: ``fp``, its smallest id and ``root``, which
    names all fingerprints that can be reached over links."""
    distinct = stored(marked.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct")
    roots = stored(connected_components(link_fingerprints(distinct.select("fp"))), "roots")
    return distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id that can be reached over links.

    Whole texts count.  NULL, empty and blank texts have fingerprint zero and
    are linked like any other; repeated rows are copies of each other.  A row
    without an id takes part; its group is named by the ids it has (NULL when
    none has one).  An empty table gives an empty result.
    """
    marked = _fingerprints(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), ["id"])
    grouped = _grouped(marked)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Ids need not be unique.  Of rows that share the smallest id one stays, and
    a row without an id stays only where the whole group has none.
    """
    # Rows get their numbers once, in the shared folder: computed again, they could come in another order.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    own_id, text = F.col("doc").getField(id_column), F.col("doc").getField(text_column)
    marked = _fingerprints(rows.select("row", own_id.alias("id"), F.xxhash64(text).alias("digest"), text.alias("text")), ["row", "id", "digest"])
    members = marked.join(_grouped(marked).select("fp", "root"), "fp")
    first = members.groupBy("root").agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "digest", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")
