"""Scoring documents with a stupid-backoff language model of the corpus.

The score of a word after its predecessors is the share of the longest known
n-gram among those with the same context, times ``BACKOFF`` for each order
that had to be given up.  Every n-gram of the corpus is known, unless a larger
number of documents is asked for that must hold it.

In logarithms this is a sum.  Each n-gram of more than one word costs
``log(BACKOFF)``, and a known one gives that back and replaces the score of
the n-gram that is shorter by its first word, which must be known too.  So every
known n-gram has one weight, whatever stands around it; one join of the
weights with the documents' n-grams and one sum per document score the corpus.

N-grams are named by 64-bit hashes, by which all tables are partitioned.  Both
sides are counted before they are shuffled: a document sends each of its
n-grams once, and a block of documents sends each of its n-grams to the counts
once.

Where every n-gram is known, no order is ever given up, and a document's score
is a sum of logarithms of counts alone: those of the n-grams that score a word,
less those of their contexts.  Then one exchange does for counting and scoring.  A
block of documents sends each of its n-grams once, with the documents that need
its count, in compressed lists; where an n-gram's lists meet, it is counted and
the sums of the documents go back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.workers import ship_package, stored

ORDER = 3
BACKOFF = 0.4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 20  # n-grams that are counted or sent on together
_BLOCK_GRAMS, _BLOCK_ROWS = 6 << 20, 1 << 16  # n-grams and documents that are listed together
_PARTS = 1024  # ranges of hashes that are counted one after another
_TASKS = 64  # each sends back sums of all documents, so more of them would need more disk
_LISTS = ["steps", "others", "needs", "rows", "signs"]


def hashed_ngrams(text: str | None, order: int) -> np.ndarray:
    """The hashes of all n-grams of up to ``order`` words, repeats included: one
    column per n-gram, with rows for itself, its context (without the last
    word) and its suffix (without the first); these are 0 for single words.

    Words are separated by ASCII white space, and A-Z count as lower case.
    """
    words = (text or "").encode().lower().split()
    singles = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    none = np.zeros(len(words), np.uint64)
    found, shorter = [np.stack([singles, none, none])], singles
    for n in range(2, min(order, len(words)) + 1):
        mixed = (shorter[:-1] ^ (shorter[:-1] >> np.uint64(29))) * _FACTOR + singles[n - 1 :]
        longer = (mixed ^ (mixed >> np.uint64(32))) * _FACTOR
        found.append(np.stack([longer, shorter[:-1], shorter[1:]]))
        shorter = longer
    return np.concatenate(found, axis=1)


def _batch(names: list[str], *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    arrays = [c if isinstance(c, pa.Array) else pa.array(c.view(np.int64)) for c in columns]
    return pa.RecordBatch.from_arrays(arrays, names)


def count_ngrams(docs: DataFrame, order: int = ORDER, text_column: str = "text") -> DataFrame:
    """How often each n-gram occurs in all texts (``n``) and in how many rows
    (``docs``), with the hashes of its context and suffix."""
    ship_package(docs.sparkSession)
    names = ["gram", "context", "suffix", "n", "docs"]

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        grams, times = np.concatenate([p[0] for p in parts], axis=1), np.concatenate([p[1] for p in parts])
        _, first, place, rows = np.unique(grams[0], return_index=True, return_inverse=True, return_counts=True)
        total = np.bincount(place, times, len(first)).astype(np.int64)
        return _batch(names, *grams[:, first], total, rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for text in batch.column(0):
                grams = hashed_ngrams(text.as_py(), order)
                _, first, times = np.unique(grams[0], return_index=True, return_counts=True)
                parts.append((grams[:, first], times))
                held += len(first)
                if held >= _BLOCK:
                    yield merged(parts)
                    parts, held = [], 0
        if parts:
            yield merged(parts)

    counted = docs.select(text_column).mapInArrow(run, ", ".join(f"{name} bigint" for name in names))
    return counted.groupBy("gram").agg(
        F.max("context").alias("context"), F.max("suffix").alias("suffix"), F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )


def weigh_ngrams(counts: DataFrame, least_documents: int = 1) -> DataFrame:
    """(``gram``, ``weight``) of every known n-gram: what it adds to the score
    of a document each time it occurs.  N-grams of several words that fewer than
    ``least_documents`` hold are not known."""
    single = F.col("context") == 0
    known = stored(counts.where(single | (F.col("docs") >= least_documents)), "known_ngrams")
    words = known.where(single)
    total = words.agg(F.sum("n")).first()[0]
    alone = words.select("gram", "suffix", F.log(F.col("n") / F.lit(total)).alias("score"))
    contexts = known.select(F.col("gram").alias("context"), F.col("n").alias("context_n"))
    longer = known.where(~single).join(contexts, "context").select("gram", "suffix", F.log(F.col("n") / F.col("context_n")).alias("score"))
    scores = stored(alone.unionByName(longer), "ngram_scores")
    replaced = scores.select(F.col("gram").alias("suffix"), F.col("score").alias("replaced"))
    gain = F.col("score") - F.col("replaced") - F.lit(math.log(BACKOFF))
    return (
        scores.where("suffix != 0").join(replaced, "suffix").select("gram", gain.alias("weight"))
        .unionByName(scores.where("suffix = 0").select("gram", F.col("score").alias("weight")))
    )


def explode_ngrams(docs: DataFrame, order: int = ORDER, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and n-gram: ``id``, ``gram``, how often it occurs
    (``n``), and the same again for single words only (``words``)."""
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = ["id", "gram", "n", "words"]

    def sent(ids: pa.Array, parts: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        rows = np.repeat([p[0] for p in parts], [len(p[1]) for p in parts])
        return _batch(names, ids.take(pa.array(rows)), *(np.concatenate([p[i] for p in parts]) for i in (1, 2, 3)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, held = batch.column(0), [], 0
            for row, text in enumerate(batch.column(1)):
                grams = hashed_ngrams(text.as_py(), order)
                found, first, times = np.unique(grams[0], return_index=True, return_counts=True)
                parts.append((row, found, times, np.where(grams[1][first] == 0, times, 0)))
                held += len(found)
                if held >= _BLOCK:
                    yield sent(ids, parts)
                    parts, held = [], 0
            if parts:
                yield sent(ids, parts)

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, gram bigint, n bigint, words bigint")


def _packed(numbers: np.ndarray) -> bytes:
    """The numbers with bytes of the same place side by side, compressed."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, length: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, decompressed_size=length * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, length).T).reshape(-1).view(kind)


def _needed(n_words: int, order: int) -> np.ndarray:
    """For every n-gram of a text, as ``hashed_ngrams`` lists them: 1 if it scores
    a word, -1 if it is the context of one that does, 0 if neither or both."""
    signs = []
    for n in range(1, min(order, n_words) + 1):
        sign = np.full(n_words - n + 1, int(n == order), np.int8)
        if n < order:
            sign[0] = 1  # nothing stands before it
            sign[: -1 if n == order - 1 else min(1, n_words - n)] -= 1
        signs.append(sign)
    return np.concatenate(signs) if signs else np.zeros(0, np.int8)


def list_ngrams(docs: DataFrame, order: int = ORDER, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The n-grams of blocks of documents by range of hashes (``part``): how often
    each occurs, and the places (``rows``) of the documents whose score needs its count.

    One more row of each block names its documents (``ids``) and their numbers of
    words.  Lists keep 56 bits of each hash: of two billion different n-grams, some
    thirty pairs are counted as one.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    schema = f"block bigint, part int, docs int, n_grams int, {', '.join(f'{name} binary' for name in _LISTS)}, ids array<{id_type}>, words array<bigint>"

    def listed(block: int, ids: list, found: list[np.ndarray], signs: list[np.ndarray], words: list[int]) -> Iterator[tuple]:
        yield (block, block % _PARTS, len(ids), 0, *[None] * len(_LISTS), ids, words)
        grams, sign = np.concatenate(found) >> np.uint64(8), np.concatenate(signs)
        rows = np.repeat(np.arange(len(found), dtype=np.uint16), [len(f) for f in found])
        by_gram = np.argsort(grams)
        grams, sign, rows = grams[by_gram], sign[by_gram], rows[by_gram]
        first = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
        times = np.diff(first, append=len(grams)).astype(np.uint32)
        needed = sign != 0
        needs = np.add.reduceat(needed, first, dtype=np.uint32) if len(first) else times
        grams, rows, sign = grams[first], rows[needed], sign[needed]
        edges = np.searchsorted(grams, np.arange(1, _PARTS, dtype=np.uint64) * np.uint64((1 << 56) // _PARTS))
        edges = np.concatenate([[0], edges, [len(grams)]])
        ends = np.concatenate([[0], np.cumsum(needs, dtype=np.int64)])[edges]
        for part in np.flatnonzero(np.diff(edges)):
            own, of_rows = slice(edges[part], edges[part + 1]), slice(ends[part], ends[part + 1])
            steps = np.diff(grams[own], prepend=np.uint64(0))
            lists = (steps, times[own] - needs[own], needs[own], rows[of_rows], sign[of_rows])
            yield (block, int(part), len(ids), len(steps), *map(_packed, lists), None, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, waiting = TaskContext.get().partitionId() * 1_000_003, 0, ([], [], [], [])
        kind = None

        def sent() -> pa.RecordBatch:
            types = [pa.int64(), *[pa.int32()] * 3, *[pa.binary()] * len(_LISTS), pa.list_(kind), pa.list_(pa.int64())]
            columns = zip(*listed(block, *waiting), strict=True)
            names = ["block", "part", "docs", "n_grams", *_LISTS, "ids", "words"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            kind = batch.column(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                grams, n_words = hashed_ngrams(text, order)[0], len((text or "").encode().split())
                for column, value in zip(waiting, (name, grams, _needed(n_words, order), n_words), strict=True):
                    column.append(value)
                held += len(grams)
                if held >= _BLOCK_GRAMS or len(waiting[0]) == _BLOCK_ROWS:
                    yield sent()
                    block, held, waiting = block + 1, 0, ([], [], [], [])
        if waiting[0]:
            yield sent()

    return source.mapInArrow(run, schema)


def sum_counts(lists: DataFrame) -> DataFrame:
    """From the lists of n-grams, one row per document: ``id``, ``n_words`` and
    ``summed``, the logarithms of the counts that its score needs."""
    id_type = lists.schema["ids"].dataType.simpleString()

    def count(rows: list[dict], sums: dict[int, np.ndarray]) -> None:
        """Counts the n-grams of one part and adds to the sums of each block's documents."""
        needs = [_unpacked(r["needs"], r["n_grams"], np.uint32) for r in rows]
        times = [_unpacked(r["others"], r["n_grams"], np.uint32) + n for r, n in zip(rows, needs, strict=True)]
        grams = np.concatenate([np.cumsum(_unpacked(r["steps"], r["n_grams"], np.uint64), dtype=np.uint64) for r in rows])
        _, place = np.unique(grams, return_inverse=True)
        logs, start = np.log(np.bincount(place, np.concatenate(times)))[place], 0
        for row, own in zip(rows, needs, strict=True):
            needed = np.repeat(logs[start : start + len(own)], own)
            start += len(own)
            places, signs = _unpacked(row["rows"], len(needed), np.uint16), _unpacked(row["signs"], len(needed), np.int8)
            sums[row["block"]] = sums.get(row["block"], 0) + np.bincount(places, needed * signs, row["docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(block: int, ids: list | None, words: list | None, sums: np.ndarray | None) -> pa.RecordBatch:
            columns = [pa.array([v], t) for v, t in zip((block, ids, words, sums), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["block", "ids", "words", "sums"])

        part, waiting, sums, types = None, [], {}, None
        for batch in batches:
            types = [pa.int64(), batch.schema.field("ids").type, pa.list_(pa.int64()), pa.list_(pa.float64())]
            for number in range(batch.num_rows):
                row = batch.slice(number, 1).to_pylist()[0]
                if row["ids"] is not None:
                    yield sent(row["block"], row["ids"], row["words"], None)
                    continue
                if row["part"] != part and waiting:
                    count(waiting, sums)
                    waiting = []
                part = row["part"]
                waiting.append(row)
        if waiting:
            count(waiting, sums)
        for block, found in sums.items():
            yield sent(block, None, None, found)

    def together(block: pa.Table) -> pa.Table:
        """The documents of one block with their sums over all parts."""
        named = block.filter(block["ids"].is_valid())
        sums = np.zeros(len(named["words"].combine_chunks().flatten()))
        for found in block["sums"].drop_null():
            sums += found.values.to_numpy()
        return pa.table([named["ids"].combine_chunks().flatten(), named["words"].combine_chunks().flatten(), pa.array(sums)], ["id", "n_words", "summed"])

    arranged = lists.repartition(_TASKS, "part").sortWithinPartitions("part")
    counted = arranged.mapInArrow(run, f"block bigint, ids {id_type}, words array<bigint>, sums array<double>")
    element = lists.schema["ids"].dataType.elementType.simpleString()
    return counted.groupBy("block").applyInArrow(together, f"id {element}, n_words bigint, summed double")


def _score_by_known(docs: DataFrame, order: int, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``n_words`` and ``log_score`` where every n-gram is known."""
    found = stored(sum_counts(list_ngrams(docs, order, id_column, text_column)), "count_sums")
    total = found.agg(F.sum("n_words")).first()[0] or 1
    # Words that nothing stands before are scored by their share of all words.
    alone = F.col("n_words") if order == 1 else F.least("n_words", F.lit(1))
    return found.groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum(F.col("summed") - alone * math.log(total)).alias("log_score"))


def _score_by_weights(docs: DataFrame, order: int, least_documents: int, id_column: str, text_column: str) -> DataFrame:
    """The same where rare n-grams are not known and shorter ones take their place."""
    weights = weigh_ngrams(count_ngrams(docs, order, text_column), least_documents)
    occurring = explode_ngrams(docs, order, id_column, text_column)
    return occurring.join(weights, "gram", "left").groupBy("id").agg(
        F.sum("words").alias("n_words"),
        (F.sum(F.col("n") * F.coalesce("weight", F.lit(0.0))) + F.sum(F.col("n") - F.col("words")) * math.log(BACKOFF)).alias("log_score"),
    )


def score_documents(
    docs: DataFrame, order: int = ORDER, least_documents: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per distinct id: ``n_words``, ``log_score`` (the sum of the
    logarithms of all words' scores) and ``mean_log_score`` (per word; higher is
    more like the rest of the corpus).

    Whole texts count.  Rows that share an id, or have none, are scored
    together.  NULL, empty and blank texts have no words: their sum is 0 and
    their mean NULL.  Other columns are left behind; an empty table gives an
    empty result.
    """
    if least_documents > 1:
        summed = _score_by_weights(docs, order, least_documents, id_column, text_column)
    else:
        summed = _score_by_known(docs, order, id_column, text_column)
    ids = docs.select(F.col(id_column).alias("every_id")).distinct()
    return ids.join(summed, F.col("every_id").eqNullSafe(F.col("id")), "left").select(
        F.col("every_id").alias(id_column),
        F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.coalesce("log_score", F.lit(0.0)).alias("log_score"),
        (F.col("log_score") / F.nullif("n_words", F.lit(0))).alias("mean_log_score"),
    )
