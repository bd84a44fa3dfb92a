"""Mining hard negatives for training embedding models.

A hard negative of an anchor and one of its positives is a vector of another
label that scores nearly as high with the anchor as the positive does, but not
higher.  Scores are inner products of integers, so results are exact.

Searching for all vectors whose score reaches some limit works on buckets of
vectors of like length, longest first.  Anchor and candidate must then enclose
an angle below a known one, so each component of the candidate's direction must
lie in a range around the anchor's.  A bucket keeps its vectors sorted by every
component; the ranges of an anchor's largest components cut stretches out of
these lists, and only vectors in all of them are scored.  Limits rise as better
vectors are found, until whole buckets of short vectors are passed over.  Where
the ranges leave most of a bucket, as in many dimensions they do, the anchors
concerned are scored together.

The anchors are one block at a time, of bounded size, sent to all tasks; every
task searches the vectors of its own partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.llm.workers import ship_package, stored

#: Components of anchors that travel to the tasks at a time: 16 MB.
ANCHOR_VALUES = 1 << 21
BUCKET = 2048
#: Largest components of an anchor whose ranges are intersected.
FOCUS = 6
_AT_ONCE = 256  # anchors that are compared with a bucket at a time
_NARROW = 8  # an anchor is scored by itself where a range leaves less than this part of a bucket
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
_LONGEST = float(1 << 26)  # inner products of vectors up to this length are exact in double precision


@dataclass
class Wanted:
    """Searches: for each the anchor's place in ``vectors``, the limits of the
    score, and the best results so far, with the highest score first."""

    vectors: np.ndarray
    own_id: np.ndarray
    own_label: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    count: int

    def __post_init__(self):
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.focus = np.argsort(-np.abs(self.vectors), axis=1)[:, :FOCUS]
        self.scores = np.full((len(self.anchor), self.count), -np.inf)
        self.ids = np.full((len(self.anchor), self.count), np.iinfo(np.int64).max)

    def limits(self) -> np.ndarray:
        """For each anchor the lowest score that still matters to one of its searches."""
        lowest = np.full(len(self.vectors), np.inf)
        np.minimum.at(lowest, self.anchor, np.maximum(self.low, self.scores[:, -1]))
        return lowest

    def take(self, searches: np.ndarray, found: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Keeps the best of what is known and what was found: rows of
        ``searches`` given by ``found``, with ids and scores."""
        rows = np.concatenate([found, np.repeat(np.arange(len(searches)), self.count)])
        ids = np.concatenate([ids, self.ids[searches].ravel()])
        scores = np.concatenate([scores, self.scores[searches].ravel()])
        order = np.lexsort((ids, -scores, rows))
        firsts = np.searchsorted(rows[order], np.arange(len(searches)))
        best = order[firsts[:, None] + np.arange(self.count)]
        self.ids[searches], self.scores[searches] = ids[best], scores[best]


class Bucket:
    """Vectors of like length, sorted by each component of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        directions = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, self.order, 0)
        self.place = np.argsort(self.order, axis=0)

    def ranges(self, wanted: Wanted, chosen: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By anchor and focus component: the stretch of the component's list
        in which all vectors lie that reach the anchor's limit."""
        lengths = np.where(wanted.lengths[chosen] > 0, wanted.lengths[chosen], 1)
        # From a limit of zero or less no angle follows.
        cosine = np.where(limits > 0, limits / (lengths * max(self.longest, 1)), -1)
        widest = np.arccos(np.clip(cosine - 1e-9, -1, 1))[:, None]
        focus = wanted.focus[chosen]
        own = np.arccos(np.clip(np.take_along_axis(wanted.vectors[chosen], focus, 1) / lengths[:, None], -1, 1))
        least, most = np.cos(np.minimum(own + widest, np.pi)) - 1e-9, np.cos(np.maximum(own - widest, 0)) + 1e-9
        starts, ends = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for component in np.unique(focus):
            here = focus == component
            starts[here] = np.searchsorted(self.sorted[:, component], least[here])
            ends[here] = np.searchsorted(self.sorted[:, component], most[here], "right")
        return starts, ends

    def candidates(self, focus: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The vectors that lie in all stretches of one anchor."""
        first = np.argmin(ends - starts)
        rows = self.order[starts[first] : ends[first], focus[first]]
        for component, start, end in zip(focus, starts, ends, strict=True):
            places = self.place[rows, component]
            rows = rows[(places >= start) & (places < end)]
        return rows

    def search(self, wanted: Wanted) -> None:
        """Brings the searches up to date with this bucket."""
        limits = wanted.limits()
        open_anchors = np.flatnonzero((limits <= wanted.lengths * self.longest * (1 + 1e-9)) & (limits < np.inf))
        for at in range(0, len(open_anchors), _AT_ONCE):
            chosen = open_anchors[at : at + _AT_ONCE]
            starts, ends = self.ranges(wanted, chosen, limits[chosen])
            narrow = (ends - starts).min(axis=1) * _NARROW < len(self.ids)
            scores = np.full((len(chosen), len(self.ids)), -np.inf)
            scores[~narrow] = wanted.vectors[chosen[~narrow]] @ self.vectors.T
            for i in np.flatnonzero(narrow):
                rows = self.candidates(wanted.focus[chosen[i]], starts[i], ends[i])
                scores[i, rows] = self.vectors[rows] @ wanted.vectors[chosen[i]]
            self._update(wanted, chosen, scores)

    def _update(self, wanted: Wanted, chosen: np.ndarray, scores: np.ndarray) -> None:
        of_label = (wanted.own_label[chosen, None] == self.labels) == wanted.same_label
        scores[~of_label | (wanted.own_id[chosen, None] == self.ids)] = -np.inf
        searches = np.flatnonzero(np.isin(wanted.anchor, chosen))
        own = scores[np.searchsorted(chosen, wanted.anchor[searches])]
        own[(own < wanted.low[searches, None]) | (own > wanted.high[searches, None])] = -np.inf
        # Only what beats the last result so far, or the last of this bucket's own best, can stay.
        last, last_id = wanted.scores[searches, -1, None], wanted.ids[searches, -1, None]
        better = (own > last) | ((own == last) & (self.ids < last_id))
        if own.shape[1] > wanted.count:
            better &= own >= np.partition(own, -wanted.count, axis=1)[:, -wanted.count, None]
        found, rows = np.nonzero(better & (own > -np.inf))
        if len(found):
            wanted.take(searches, found, self.ids[rows], own[found, rows])


def usable(vectors: DataFrame, scale: float, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """(``id``, ``label``, ``length``, ``code``) of the vectors that take part;
    ``code`` holds the scaled components, rounded down, in double precision."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"), F.col(vector_column).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    once = rows.where(F.size("vector") == (common.n if common else 0)).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            values = np.floor(lists.flatten().to_numpy().astype(np.float64) * scale).reshape(len(lists), -1)
            columns = [*batch.columns[:2], pa.array(np.linalg.norm(values, axis=1)), pa.array([v.tobytes() for v in values], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "length", "code"])

    coded = once.select("id", "row.label", "row.vector").mapInArrow(encode, "id bigint, label bigint, length double, code binary")
    return coded.where(F.col("length") <= _LONGEST)


def _matrix(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.float64).reshape(len(codes), -1)


def _best(points: DataFrame, anchors: pa.Table, searches: tuple[np.ndarray, np.ndarray, np.ndarray], same_label: bool, count: int) -> DataFrame:
    """(``search``, ``rank``, ``id``, ``score``): the best results of each
    search, which is given by its anchor's row and the limits of the score."""
    own = _matrix(anchors["code"]), anchors["id"].to_numpy(), anchors["label"].to_numpy()
    sent = points.sparkSession.sparkContext.broadcast((*own, *searches, same_label, count))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = Wanted(*sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET):
                ids, labels, codes = batch.slice(at, BUCKET).columns
                Bucket(ids.to_numpy(), labels.to_numpy(), _matrix(codes)).search(wanted)
        search, place = np.nonzero(wanted.scores > -np.inf)
        columns = search, wanted.ids[search, place], wanted.scores[search, place].astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["search", "id", "score"])

    found = points.select("id", "label", "code").mapInArrow(run, "search bigint, id bigint, score bigint")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("search", "rank", "id", "score")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Callable[[Column], Column],
    scale: float = 256,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """The best negatives of each anchor and positive.

    Anchors are the vectors whose id ``is_anchor`` accepts.  Components are
    multiplied by ``scale`` and rounded down, so every score is a whole number.
    An anchor's positives are its best others of the same label; a positive's
    negatives are the best vectors of other labels that score at least
    ``least_percent`` of what it does, and at most as much.  Ties go to the
    smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Vectors take part that have an id, a label and only finite components, and
    are as long as most; scaled, they may be up to 2^26 long.  Rows that share
    an id count as one, with the smallest label and vector.  Other columns are
    left behind; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    # Each task meets long vectors first, which raise the limits early.
    points = stored(usable(vectors, scale, id_column, vector_column, label_column).sortWithinPartitions(F.desc("length"), "id"), "points")
    asked = points.where(is_anchor(F.col("id")))
    known = asked.agg(F.count("*").alias("n"), F.max(F.octet_length("code")).alias("bytes")).first()
    size = max(1, ANCHOR_VALUES * 8 // max(known.bytes or 0, 8))
    parts = -(-2 * known.n // size)
    mined = None
    for part in range(parts):
        every = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).orderBy("id").toArrow()
        for at in range(0, every.num_rows, size):
            found = stored(_mine_block(points, every.slice(at, size), positives, negatives, least_percent), f"negatives_{part}_{at}")
            mined = found if mined is None else mined.unionByName(found)
    return spark.createDataFrame([], RESULT) if mined is None else mined


def _mine_block(points: DataFrame, anchors: pa.Table, positives: int, negatives: int, least_percent: int) -> DataFrame:
    everyone = np.arange(anchors.num_rows)
    unlimited = np.full(anchors.num_rows, np.inf)
    best = _best(points, anchors, (everyone, -unlimited, unlimited), True, positives).orderBy("search", "rank").toArrow()
    anchor, positive_score = best["search"].to_numpy(), best["score"].to_numpy()
    # Scores are whole numbers, so the limit is the next whole one.
    low = -(-least_percent * positive_score // 100)
    pairs = pa.table({
        "search": np.arange(len(anchor)), "anchor_id": anchors["id"].to_numpy()[anchor], "positive_id": best["id"], "positive_score": positive_score,
    })
    found = _best(points, anchors, (anchor, low.astype(np.float64), positive_score.astype(np.float64)), False, negatives)
    # At most a few pairs for each anchor of the block.
    named = found.join(F.broadcast(points.sparkSession.createDataFrame(pairs)), "search")
    return named.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
