"""Encoding with a stored SentencePiece model, with every piece's place in the text.

Normalisation replaces, at each place, the longest stretch that the model's
compiled character map lists, and notes which bytes of the original each
resulting character came from.  Encoding then joins neighbouring characters in
the order of the model's scores.  A piece covers some normalised characters, so
it covers the original bytes that these came from, however much the map changed
them: a piece can always be shown, masked or cut out in the text as it was.

Pieces never reach across two characters that stand side by side in no entry
of the model, so a text is cut there, and stretches that were seen before are
not encoded again.  Texts without very long words or runs of blanks are joined by
``tiktoken``, which follows the same order once it has put the bytes of each
character together.
"""

from __future__ import annotations

import codecs
import heapq
import re
from array import array
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from loglens.llm.workers import Remembered, map_texts

#: Stretches whose pieces a worker remembers.
REMEMBERED = 400_000
SPACE = "▁"  # how models write a blank
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2
_LONG = 200  # characters from which a heap finds the next pair to join

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def read_fields(message: bytes) -> dict[int, list]:
    """The fields of a protocol-buffer message: by number, all values in order."""
    found: dict[int, list] = {}
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            value = number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            value = message[at : at + size]
            at += size
        found.setdefault(key >> 3, []).append(value)
    return found


class CharacterMap:
    """A compiled character map: a trie in one array, and the texts its ends point to.

    A unit of the array holds the byte that leads to it, whether an entry ends
    there, and how far off its followers lie: the follower for a byte is found
    by combining position, distance and byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]

    def longest(self, data: bytes, start: int) -> tuple[int, str] | None:
        """Length and replacement of the longest entry that ``data`` has at ``start``."""
        units, found = self.units, None
        at = (units[0] >> 10) << ((units[0] & 512) >> 6)
        for end in range(start, len(data)):
            at ^= data[end]
            unit = units[at]
            if unit & 0x800000FF != data[end]:
                break
            at ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit & 256:
                found = end + 1 - start, units[at] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.texts[found[1] : self.texts.index(0, found[1])].decode()


class Normaliser:
    """Brings texts into a model's form and keeps where each character came from."""

    def __init__(self, settings: dict[int, list]):
        compiled = settings.get(2, [b""])[0]
        self.map = CharacterMap(compiled) if compiled else None
        self.begin = SPACE if settings.get(3, [1])[0] else ""
        self.squeeze = bool(settings.get(4, [1])[0])
        if not settings.get(5, [1])[0]:
            raise ValueError("models that leave blanks as they are can't be used")

    def __call__(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text and, for each of its characters, the first byte
        of the original text (UTF-8) that it stands for and the one after the last."""
        data = text.encode()
        starts = np.arange(len(data) + 1) if text.isascii() else np.append(np.flatnonzero(np.frombuffer(data, np.int8) >= -64), len(data))
        if self.map is None and not self.squeeze:
            normal = text.replace(" ", SPACE)
            starts, ends = starts[:-1], starts[1:]
        else:
            normal, starts, ends = self._replace(text, data, starts)
        if normal and self.begin:
            zero = np.zeros(1, starts.dtype)
            return self.begin + normal, np.concatenate([zero, starts]), np.concatenate([zero, ends])
        return normal, starts, ends

    def _replace(self, text: str, data: bytes, places: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
        made, starts, ends = [], [], []
        byte_at, character, at = places.tolist(), 0, 0
        while at < len(data):
            found = self.map.longest(data, at) if self.map else None
            end = at + found[0] if found else byte_at[character + 1]
            for c in found[1] if found else text[character]:
                if c != " " or not self.squeeze or made and made[-1] != SPACE:
                    made.append(SPACE if c == " " else c)
                    starts.append(at)
                    ends.append(end)
            while byte_at[character] < end:
                character += 1
            at = end
        while self.squeeze and made and made[-1] == SPACE:
            made.pop(), starts.pop(), ends.pop()
        return "".join(made), np.array(starts, np.int64), np.array(ends, np.int64)


class PieceEncoder:
    """Encodes and decodes with a SentencePiece model of the pair-joining kind.

    Raises ``ValueError`` for other kinds, and for models with pieces that users
    defined or without pieces for single bytes.
    """

    def __init__(self, model: bytes):
        stored = read_fields(model)
        pieces = [read_fields(p) for p in stored[1]]
        kinds = [p.get(3, [_NORMAL])[0] for p in pieces]
        if read_fields(stored[2][0]).get(3, [1])[0] != _BPE or not set(kinds) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE} or kinds.count(_BYTE) != 256:
            raise ValueError("not a pair-joining model with pieces for all bytes")
        texts = [p[1][0].decode() for p in pieces]
        self.normalise = Normaliser(read_fields(stored[3][0]))
        self.end = texts.index("</s>")
        self.controls = np.array([k == _CONTROL for k in kinds])
        self.byte_ids = [texts.index(f"<0x{b:02X}>") for b in range(256)]
        byte_of = {i: b for b, i in enumerate(self.byte_ids)}
        unknown = read_fields(stored[2][0]).get(44, [" ⁇ ".encode()])[0]
        written = {_CONTROL: b"", _UNKNOWN: unknown}
        self.bytes_of = [
            bytes([byte_of[i]]) if k == _BYTE else written[k] if k in written else t.replace(SPACE, " ").encode()
            for i, (k, t) in enumerate(zip(kinds, texts, strict=True))
        ]

        self.ids = {t: i for i, (k, t) in enumerate(zip(kinds, texts, strict=True)) if k == _NORMAL}
        self.blank_first = {i for t, i in self.ids.items() if t[0] == SPACE} if self.normalise.begin else set()
        scores = [np.frombuffer(p.get(2, [b"\0" * 4])[0], "<f4")[0] for p in pieces]
        self.rank = {t: -float(scores[i]) for t, i in self.ids.items()}
        self.beside = {pair for t in self.ids for pair in pairwise(t)}
        joined = {c for pair in self.beside for c in pair}
        alone = "".join(re.escape(c) for c in map(chr, range(128)) if c not in joined and c != " ")
        # A run of blanks goes with what follows it, unless some entry has a blank inside.
        inner = any(b == SPACE != a for a, b in self.beside)
        self.stretches = re.compile("(?s).+" if inner else rf"[{alone}]|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+")
        self.known = Remembered(self._encode_stretch, REMEMBERED)

        self.joiner = None if inner or SPACE not in self.ids else self._make_joiner()

        # Characters that a piece covers.  The bytes of one character all cover it; its first one moves on.
        self.covers = np.array([1 if k == _BYTE else 0 if k in written else len(t) for k, t in zip(kinds, texts, strict=True)])
        self.moves = np.array([0 if byte_of.get(i, 0) & 0xC0 == 0x80 else n for i, n in enumerate(self.covers.tolist())])

    def _make_joiner(self) -> tiktoken.Encoding | None:
        """Joins like :meth:`_join`, on bytes and with a blank for ``SPACE``;
        None if two entries share a score, which needs an order of its own."""
        # Entries that joining never makes are left out: a text that is one of them would be taken whole.
        # Runs of blanks often share one score; texts that have any are not given to it.
        made = sorted((t for t in self.ids if len(t) > 1 and t.strip(SPACE) and self._join(t) == [t]), key=self.rank.__getitem__)
        if len({self.rank[t] for t in made}) < len(made):
            return None
        data = {t: t.replace(SPACE, " ").encode() for t in self.ids}
        characters = {c.encode() for t in self.ids for c in t if c > "\x7f" and c != SPACE}
        # Before all entries come the characters, made byte by byte from the left.
        begun = sorted({c[:n] for c in characters for n in range(2, len(c) + 1)})
        order = [*(bytes([b]) for b in range(256)), *begun, *(data[t] for t in made)]
        own = {data[t]: i for t, i in self.ids.items()}
        self.id_of = np.array([own[x] if x in own else self.byte_ids[x[0]] if len(x) == 1 else -1 for x in order], np.int32)
        # What is left of characters without an entry is written as bytes.
        self.left_over = {i: [self.byte_ids[b] for b in x] for i, x in enumerate(order) if self.id_of[i] < 0}
        return tiktoken.Encoding("stored", pat_str=" ?[^ ]+| ", mergeable_ranks={x: i for i, x in enumerate(order)}, special_tokens={})

    def _join(self, word: str) -> list[str]:
        """Joins the best-scored neighbours, leftmost first, until no entry is left to make."""
        parts, rank, never = list(word), self.rank.get, float("inf")
        if len(parts) >= _LONG:
            return self._join_long(parts)
        ranks = [rank(a + b, never) for a, b in pairwise(parts)]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], never)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], never)
        return parts

    def _join_long(self, parts: list[str]) -> list[str]:
        """The same for very long words, in time that hardly grows faster than they do."""
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        waiting = [(self.rank[a + b], i, a + b) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.rank]
        heapq.heapify(waiting)
        while waiting:
            _, i, joined = heapq.heappop(waiting)
            j = after[i]
            if not parts[i] or j == len(parts) or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j] = joined, ""
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts) and parts[left] + parts[right] in self.rank:
                    heapq.heappush(waiting, (self.rank[parts[left] + parts[right]], left, parts[left] + parts[right]))
        return [p for p in parts if p]

    def _encode_stretch(self, stretch: str) -> bytes:
        """The ids of a stretch, as bytes."""
        # Words of letters only are rarely cut further, which would save nothing.
        cuts = None if stretch[1:].isalpha() else [i for i, pair in enumerate(pairwise(stretch), 1) if pair not in self.beside]
        if cuts:
            return b"".join([self.known[stretch[a:b]] for a, b in pairwise([0, *cuts, len(stretch)])])
        ids = array("i")
        for part in self._join(stretch):
            own = self.ids.get(part)
            ids.extend((own,) if own is not None else [self.byte_ids[b] for b in part.encode()])
        return ids.tobytes()

    def encode_normal(self, normal: str) -> np.ndarray:
        """The ids of a normalised text."""
        blank = normal.replace(SPACE, " ")
        if self.joiner and "  " not in blank and max(map(len, blank.split(" "))) < _LONG:
            joined = self.joiner.encode_ordinary(blank)
            ids = self.id_of[joined]
            if len(ids) and ids.min() < 0:
                ids = np.array([i for j, own in zip(joined, ids.tolist(), strict=True) for i in (self.left_over[j] if own < 0 else (own,))], np.int32)
            return ids
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.stretches.findall(normal))), np.int32)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of a whole text, and the first byte of each piece in the
        text and the one after its last.  The blank that models put before a
        text covers nothing; the bytes of one character all cover the whole of it."""
        normal, starts, ends = self.normalise(text or "")
        ids = self.encode_normal(normal)
        last = np.cumsum(self.moves[ids])
        return ids, starts[last - self.covers[ids]], ends[last - 1]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the blank that was put before it.  Bytes
        that form no character are shown as U+FFFD each; marks such as the end
        of a text are left out, and bytes on both sides of one stay apart."""
        cuts = np.flatnonzero(self.controls[ids]).tolist()
        ids = ids.tolist()
        runs = [b"".join(map(self.bytes_of.__getitem__, ids[a:b])) for a, b in pairwise([0, *cuts, len(ids)])]
        text = "".join([run.decode("utf-8", "each_byte") for run in runs])
        first = next((i for i in ids if self.bytes_of[i]), None)
        return text[1:] if first in self.blank_first else text


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model file's bytes, made once in each worker."""
    return PieceEncoder(model)


def read_model(path: str) -> bytes:
    """The bytes of a model file, read once on the driver and sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """Lists of 32-bit integers."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *arrays]).astype(np.int32)))


def encode_documents(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes every whole text; one row per input row.

    Returns the id column, ``ids``, and for each id the bytes of the original
    text (UTF-8) that it covers, from ``starts`` up to ``ends``.  A NULL or
    empty text has no ids; repeated rows are encoded like any others, and other
    columns are left behind.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def encode(texts: pa.Array) -> list[pa.Array]:
        own = encoder(sent.value)
        encoded = [own.encode(t.as_py()) for t in texts]
        return [_lists([e[i] for e in encoded]) for i in range(3)]

    return map_texts(docs, text_column, [id_column], "ids array<int>, starts array<int>, ends array<int>", encode)


def digest_encodings(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes every whole text, closes it with the end id, and decodes it again.

    Returns the id column, how many ids there are (``n_tokens``), SHA-256
    digests of the ids in decimal, joined by blanks, and of the decoded text,
    and ``covered_bytes``, how many bytes of the text its pieces cover.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def digest(texts: pa.Array) -> list[pa.Array]:
        own = encoder(sent.value)
        rows = []
        for text in texts:
            ids, starts, ends = own.encode(text.as_py())
            ids = np.append(ids, own.end)
            # Bytes of one character cover it together, so it counts where a piece reaches further than the one before.
            reached = np.maximum(starts, np.append(0, ends[:-1]) if len(ends) else ends)
            written = " ".join(map(str, ids.tolist())).encode()
            rows.append((len(ids), sha256(written).hexdigest(), sha256(own.decode(ids).encode()).hexdigest(), int((ends - reached).sum())))
        counts, ids_digests, text_digests, covered = zip(*rows, strict=True) if rows else ((), (), (), ())
        return [pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string()), pa.array(covered, pa.int64())]

    return map_texts(docs, text_column, [id_column], "n_tokens bigint, ids_sha256 string, decoded_sha256 string, covered_bytes bigint", digest)
