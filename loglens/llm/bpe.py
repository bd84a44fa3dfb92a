"""Byte-pair encoding and decoding with a stored ``tokenizers`` vocabulary.

A sequence of tokens is what byte-pair merging makes of a text exactly when
every two neighbours would stay apart if merged on their own, so each prefix of
a word has one possible last token.  Encoding takes the longest entry that fits
the token before it.  Where none fits, the token before was wrong: no sequence
passes the place where it ends, so that place is marked and never tried again.

The text is first brought into the form the vocabulary was made for: NFC,
lower case, split into words, bytes as printable characters.  The strings of
the special tokens are cut out before that and keep their own ids.

Whole texts are encoded, of any length; work per word is linear in its length
times the length of the longest entry.  A NULL text counts as empty: no ids,
decoded to the empty text.  Repeated rows are encoded like any others, and
columns of the input other than the text are passed through only when named.
"""

from __future__ import annotations

import gc
import json
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from loglens.llm.workers import Remembered, map_texts

#: Blank-separated stretches whose encodings a worker remembers.
REMEMBERED = 750_000

_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_BLANKS = regex.compile(r"\p{White_Space}+")
_SEPARATORS = regex.compile("[\x1c-\x1f]")  # Python counts these as white space, the vocabulary's rules don't
_listed: set[str] = set()  # characters of earlier texts that Python's Unicode tables list
_END = "</w>"
_END_CHAR = "\x00"  # stands for the word end inside the tree; no byte is shown as it


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte: itself where it is
    printable Latin-1, else the next unused one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def has_unlisted(text: str) -> bool:
    """Whether a text has characters that Python's Unicode tables don't list yet."""
    if _listed.issuperset(text):
        return False
    _listed.update(c for c in set(text) if unicodedata.category(c) != "Cn")
    return not _listed.issuperset(text)


class Neighbours(dict):
    """Whether two tokens, given as one number, stay apart; remembered for up to ``size`` pairs."""

    def __init__(self, stay_apart: Callable[[int, int], bool], size: int):
        super().__init__()
        self.stay_apart, self.size = stay_apart, size

    def __missing__(self, pair: int) -> bool:
        if len(self) >= self.size:
            self.clear()
        found = self[pair] = self.stay_apart(pair >> 32, pair & 0xFFFFFFFF)
        return found


def prefix_tree(entries: dict[str, int]) -> dict:
    """The entries by their characters.  Under the empty text, each node lists
    the length and token of all entries that its path begins with, longest first."""
    root: dict = {}
    for text, token in entries.items():
        node = root
        for c in text:
            node = node.setdefault(c, {})
        node[""] = ((len(text), token),)
    waiting = [(root, ())]
    while waiting:
        node, shorter = waiting.pop()
        own = node[""] = node.get("", ()) + shorter
        waiting += [(deeper, own) for c, deeper in node.items() if c]
    return root


class WordEncoder:
    """Encodes and decodes with the vocabulary and merges of a ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        stored = json.loads(definition)
        vocabulary = stored["model"]["vocab"]
        self.text_of = {i: t for t, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.text_of.update({i: t for t, i in self.special.items()})
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.byte_text = byte_characters()

        # The rank at which two neighbours merge, and for every merged entry its rank and halves.
        self.rank: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(stored["model"]["merges"]):
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.made_of.setdefault(vocabulary[left + right], (rank, *pair))

        self.tree = prefix_tree(
            {t.removesuffix(_END) + _END_CHAR if t.endswith(_END) and t != _END else t: i for t, i in vocabulary.items()}
        )
        self.apart = Neighbours(self.stay_apart, REMEMBERED)
        self.known = Remembered(self._encode_stretch, REMEMBERED)
        # Only its normaliser and splitter are used, so the library need not hold the entries too.
        without = {"added_tokens": [], "post_processor": None, "model": stored["model"] | {"vocab": {}, "merges": []}}
        self.rules = Tokenizer.from_str(json.dumps(stored | without))

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of both entries gives exactly these two.

        Undoes the merges that made them, latest first.  If the pieces that
        face each other at some moment would have merged with each other
        before the merge undone last, the border does not hold.
        """
        never = len(self.rank)
        # Merges of one rank go from left to right, so the left side's comes first.
        until = (never, 0)
        while True:
            rank = self.rank.get((left, right))
            if rank is not None and (rank, 0.5) < until:
                return False
            left_made, right_made = self.made_of.get(left), self.made_of.get(right)
            if left_made is None and right_made is None:
                return True
            if right_made is None or left_made is not None and left_made[0] > right_made[0]:
                until, left = (left_made[0], 0), left_made[2]
            else:
                until, right = (right_made[0], 1), right_made[1]

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, given as printable byte characters."""
        word += _END_CHAR
        tree, apart, size = self.tree, self.apart, len(word)
        ids, starts, closed, at = [], [], set(), 0
        while at < size:
            node = tree
            for c in word[at:]:
                if c not in node:
                    break
                node = node[c]
            before = ids[-1] << 32 if ids else -1
            for length, token in node[""]:
                if (before < 0 or apart[before | token]) and at + length not in closed:
                    ids.append(token)
                    starts.append(at)
                    at += length
                    break
            else:
                closed.add(at)
                ids.pop()
                at = starts.pop()
        return ids

    def _encode_stretch(self, stretch: str) -> bytes:
        """The ids of a stretch without blanks, as bytes."""
        if stretch.isascii() and stretch.isalpha():
            return array("I", self.encode_word(stretch)).tobytes()
        if has_unlisted(stretch):
            # Newer than Python's tables: whether it is a letter is for the vocabulary's own rules to say.
            shown = [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(stretch)]
            return b"".join([array("I", self.encode_word(word)).tobytes() for word in shown])
        words = _WORDS.findall(stretch)
        if words != [stretch]:
            return b"".join(map(self.known.__getitem__, words))
        shown = stretch if stretch.isascii() and stretch.isprintable() else "".join(map(self.byte_text.__getitem__, stretch.encode()))
        return array("I", self.encode_word(shown)).tobytes()

    def _encode_plain(self, text: str) -> bytes:
        """The ids of a text without special tokens."""
        normal = normalise(text) if text.isascii() or not has_unlisted(text) else self.rules.normalizer.normalize_str(text)
        return b"".join(map(self.known.__getitem__, stretches(normal)))

    def encode_bytes(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        pieces, at = [], 0
        for special in self.special_pattern.finditer(text or ""):
            pieces += self._encode_plain(text[at : special.start()]), array("I", [self.special[special[0]]]).tobytes()
            at = special.end()
        return b"".join([*pieces, self._encode_plain((text or "")[at:])])

    def encode(self, text: str | None) -> list[int]:
        return array("I", self.encode_bytes(text)).tolist()

    def decode(self, ids) -> str:
        """The entries of the ids, joined by a space: the vocabulary names no decoder."""
        return " ".join(map(self.text_of.__getitem__, ids))


def normalise(text: str) -> str:
    """NFC and lower case, each character by itself (a final sigma stays a plain one)."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def stretches(text: str) -> list[str]:
    """The stretches between white space."""
    return [x for x in _BLANKS.split(text) if x] if _SEPARATORS.search(text) else text.split()


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """The encoder of a vocabulary file's text, made once in each worker."""
    made = WordEncoder(definition)
    gc.freeze()  # its many small tables stay; looking them over again and again costs more than encoding
    return made


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, read once on the driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes every whole text and decodes it again; one row per input row.

    Returns the id column, ``ids`` (array of int) and ``decoded`` (string).
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> list[pa.Array]:
        own = encoder(sent.value)
        encoded = [own.encode_bytes(t.as_py()) for t in texts]
        return [_id_lists(encoded), pa.array([own.decode(array("I", ids)) for ids in encoded], pa.string())]

    return map_texts(docs, text_column, [id_column], "ids array<int>, decoded string", encode)


def _id_lists(encoded: list[bytes]) -> pa.Array:
    """Lists of 32-bit integers from their bytes."""
    offsets = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def digest_encodings(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes and decodes like :func:`encode_documents`, and returns only how
    many ids each text has and the SHA-256 digests of its ids (little-endian
    unsigned 32-bit integers) and of the decoded text (UTF-8)."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def digest(texts: pa.Array) -> list[pa.Array]:
        own = encoder(sent.value)
        rows = []
        for text in texts:
            ids = own.encode_bytes(text.as_py())
            decoded = own.decode(array("I", ids))
            rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded.encode()).hexdigest()))
        counts, *digests = zip(*rows, strict=True) if rows else ((), (), ())
        return [pa.array(counts, pa.int64()), *(pa.array(d, pa.string()) for d in digests)]

    return map_texts(docs, text_column, [id_column], "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digest)
