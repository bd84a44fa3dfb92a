"""A quality score for documents, learned from pairs.

The model is Bradley and Terry's: the chance that one document is better than
another is the logistic function of the difference of their scores.  Scores
are linear in measurements of the text, so learning is logistic regression on
feature differences of (good, poor) pairs.

The measurements are counts of marks, words and lines, and how often short runs
of letters occur, in hashed places.  A labelled good document is also preferred
to a copy of itself in which the letters of every word are shuffled: texts must
be made of words, not only look like them from afar.

A raw score becomes a number from 0 to 1 by the quantile it reaches among the
labelled documents, set so that the quantile which parts their poor from their
good share lies at ``THRESHOLD``.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.workers import map_texts

#: Labelled documents of each class to learn from, at most.
MAX_PER_CLASS = 10_000
#: Documents scoring this or more count as good.
THRESHOLD = 0.3
_PAIRS_PER_DOCUMENT = 20
_STEPS = 300
_GOOD_LOST = 10
_COUNTS = 10  # measurements ahead of the runs of letters; the last tells how full a short text is
_RUN_PLACES = 512
_AT_ONCE = 1 << 20  # bytes or letters of a text that are handled at a time

_MARKS = [b"!?", b"|<>#*$%&@^~=+_\\/{}[]", b"0123456789", b",.;:"]


def _counts(data: bytes) -> list[float]:
    """Counts of marks, words and lines, which don't depend on the language."""
    words = data.split()
    n = len(words)
    if not n:
        return [0.0] * _COUNTS
    size = len(data)
    marks = [min((size - len(data.translate(None, m))) / n, 3.0) for m in _MARKS]
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    return [
        *marks,
        sum(map(bytes.isupper, words)) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(zip(words, words[1:], words[2:], strict=False))) / max(n - 2, 1) if n > 2 else 0.0,
        1 - len(set(lines)) / len(lines),
        min(size / n, 40.0) / 10,
        min(n, 50) / 50,
    ]


def _runs(data: bytes) -> np.ndarray:
    """Square roots of the shares that runs of three bytes have, by hashed place."""
    found = np.zeros(_RUN_PLACES)
    codes = np.frombuffer(data, np.uint8)
    for at in range(0, len(codes) - 2, _AT_ONCE):
        part = codes[at : at + _AT_ONCE + 2].astype(np.uint32)
        mixed = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        found += np.bincount(mixed >> 23, minlength=_RUN_PLACES)
    return np.sqrt(found / max(found.sum(), 1))


def features(text: str | None) -> np.ndarray:
    """Measurements of a whole text; all zero for a NULL, empty or blank text."""
    text = text or ""
    if not text.strip():
        return np.zeros(_COUNTS + _RUN_PLACES, np.float32)
    return np.concatenate([_counts(text.encode()), _runs(text.lower().encode())]).astype(np.float32)


def shuffle_letters(text: str | None) -> str:
    """The text with the characters of every word in another order, always the
    same one for the same text."""
    chance = np.random.default_rng(len(text or ""))
    parts = []
    for at in range(0, len(text or ""), _AT_ONCE):
        letters = np.frombuffer(text[at : at + _AT_ONCE].encode("utf-32-le"), np.uint32)
        blank = np.isin(letters, [9, 10, 11, 12, 13, 32])
        word = 2 * np.cumsum(blank) + ~blank  # a blank comes before the word that follows it
        parts.append(letters[np.argsort(word + chance.random(len(letters)))].tobytes().decode("utf-32-le"))
    return "".join(parts)


@dataclass
class QualityModel:
    """Weights of the standardised features, and raw scores at rising quantiles."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self, measured: np.ndarray) -> np.ndarray:
        raw = _standardise(measured, self.mean, self.scale) @ self.weights
        return np.interp(raw, self.knots, self.levels)


def _standardise(measured: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Features on a common scale.  All runs of letters together weigh about as
    much as the counts, and less in texts that are too short to tell."""
    even = np.clip((measured - mean) / scale, -8, 8)
    even[:, _COUNTS:] *= measured[:, _COUNTS - 1 : _COUNTS] / 8
    return even


def is_held_out(id_column: Column) -> Column:
    """Whether a document's label is kept from learning: one in five, by its id."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(good: np.ndarray, poor: np.ndarray) -> QualityModel:
    """Fits the pairwise model to the features of good and of poor documents.

    Without documents of both kinds there is nothing to compare: every
    document then scores halfway.
    """
    if not len(good) or not len(poor):
        width = len(features(None))
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), np.array([0.0]), np.array([0.5]))
    every = np.vstack([good, poor])
    mean, scale = every.mean(0), np.maximum(every.std(0), 1e-3)
    good, poor = _standardise(good, mean, scale), _standardise(poor, mean, scale)
    chance = np.random.default_rng(0)
    size = _PAIRS_PER_DOCUMENT * max(len(good), len(poor))
    better, worse = chance.integers(len(good), size=size), chance.integers(len(poor), size=size)
    weights, speed = np.zeros(good.shape[1], np.float32), np.zeros(good.shape[1], np.float32)
    for _ in range(_STEPS):
        ahead = (good @ weights)[better] - (poor @ weights)[worse]
        losing = 1 / (1 + np.exp(np.clip(ahead, -30, 30)))
        # The slope over all pairs, summed by document first.
        up, down = np.bincount(better, losing, len(good)), np.bincount(worse, losing, len(poor))
        slope = (up.astype(np.float32) @ good - down.astype(np.float32) @ poor) / size - 0.001 * weights
        speed = 0.9 * speed + slope
        weights = weights + 0.3 * speed

    # The raw score that parts the classes best: the quantile with the fewest on the wrong side,
    # where a good document that is lost counts as much as several poor ones that stay.
    high, low = np.sort(good @ weights), np.sort(poor @ weights)
    places = np.unique(np.concatenate([high, low]))
    wrong = _GOOD_LOST * np.searchsorted(high, places) / len(high) + 1 - np.searchsorted(low, places) / len(low)
    best = np.flatnonzero(wrong == wrong.min())
    border = (places[best[0]] + places[max(best[0] - 1, 0)]) / 2
    below, above = places[places < border], places[places >= border]
    steps = np.linspace(0, 1, 51)
    lower = np.quantile(below, steps[:-1]) if len(below) else np.array([border - 1])
    upper = np.quantile(above, steps)
    knots = np.concatenate([lower, [border], upper])
    levels = np.concatenate([THRESHOLD * np.linspace(0, 1, len(lower), endpoint=False), THRESHOLD + (1 - THRESHOLD) * np.linspace(0, 1, len(upper) + 1)])
    return QualityModel(mean, scale, weights, knots, levels)


def _measure_all(texts: pa.Array) -> list[pa.Array]:
    """The features of texts and of their shuffled copies, as bytes."""
    every = [t.as_py() for t in texts]
    return [pa.array([features(t).tobytes() for t in some], pa.binary()) for some in (every, map(shuffle_letters, every))]


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """Learns from the labelled documents that are not held out.

    ``labels`` has the id and ``quality`` (1 good, 0 poor; other rows are
    ignored).  At most ``MAX_PER_CLASS`` labels of each class are used, chosen
    by a hash of the id, so their features fit in the driver.  An id counts once,
    however often its label or its document is repeated.  As many good documents
    as there are poor ones also count as poor with their letters shuffled.
    """
    chosen = [
        labels.select(F.col(id_column).alias("id"), "quality")
        .where((F.col("quality") == quality) & F.col("id").isNotNull() & ~is_held_out(F.col("id")))
        .distinct()
        .orderBy(F.xxhash64("id"), "id")
        .limit(MAX_PER_CLASS)
        for quality in (0, 1)
    ]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # At most 2 * MAX_PER_CLASS rows of two numbers.
    labelled = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")
    measured = map_texts(labelled, "text", ["id", "quality"], "features binary, shuffled binary", _measure_all)
    one = F.min(F.struct("features", F.when(F.col("quality") == 1, F.col("shuffled")).alias("shuffled")))
    rows = measured.groupBy("id", "quality").agg(one.alias("one")).select("id", "quality", "one.*").collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r["id"]).encode()), r["id"], r["features"]))
    good, poor = ([r for r in rows if r["quality"] == quality] for quality in (1, 0))
    table = lambda codes: np.frombuffer(b"".join(codes), np.float32).reshape(-1, _COUNTS + _RUN_PLACES)
    return learn(table(r["features"] for r in good), table([r["features"] for r in poor] + [r["shuffled"] for r in good[: len(poor)]]))


def score_documents(docs: DataFrame, model: QualityModel, keep: list[str], text_column: str = "text") -> DataFrame:
    """The ``keep`` columns and ``score``, from 0 to 1, of every whole text.
    Scores depend on the text alone: equal texts, equal scores."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        measured = np.array([features(t.as_py()) for t in texts]).reshape(len(texts), _COUNTS + _RUN_PLACES)
        return [pa.array(model.score(measured), pa.float64())]

    return map_texts(docs, text_column, keep, "score double", compute)


def keep_good(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """The documents that score ``THRESHOLD`` or more, with all their columns."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    scored = score_documents(docs.toDF(*names), model, names, names[docs.columns.index(text_column)])
    return scored.where(F.col("score") >= THRESHOLD).select(*names).toDF(*docs.columns)
