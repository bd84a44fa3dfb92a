"""Aligned tokens compared with a plain computation over byte ranges."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from loglens.llm import alignment
from loglens.llm.bpe import byte_characters, read_vocabulary
from loglens.llm.queries import piece_model


@pytest.fixture(scope="module")
def files():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return path, read_vocabulary(path), piece_model()


def plain(texts: list[str | None], path: str, model: bytes) -> list[tuple]:
    """The same numbers, from every token's byte range and all pairs in a text."""
    bytewise, piecewise = Tokenizer.from_file(path), sentencepiece.SentencePieceProcessor(model_proto=model)
    bytewise.encode_special_tokens = True
    byte_of = {c: b for b, c in byte_characters().items()}

    def ranges(ids: list[int], as_bytes) -> list[tuple[int, int, int]]:
        found, at = [], 0
        for i in ids:
            found.append((i, at, at := at + len(as_bytes(i))))
        return found

    def of_piece(i: int) -> bytes:
        piece = piecewise.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if piecewise.is_byte(i) else piece.replace("▁", " ").encode()

    links, groups, sizes = [], [], []
    for text in texts:
        data = f" {text}".encode() if text else b""
        a = ranges(bytewise.encode(f" {text}", add_special_tokens=False).ids if text else [], lambda i: bytes(byte_of[c] for c in bytewise.id_to_token(i)))
        b = ranges(piecewise.encode(text or ""), of_piece)
        if b"".join(of_piece(i) for i, _, _ in b) != data:
            a = b = []
        cuts = sorted({end for _, _, end in a} & {end for _, _, end in b})
        parts = []
        for start, end in zip([0, *cuts], cuts, strict=False):
            parts.append("|".join(",".join(str(i) for i, x, y in side if start <= x and y <= end) for side in (a, b)))
        groups.append(";".join(parts))
        sizes.append((len(a), len(b), len(cuts)))
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
    held = Counter(pair for own in links for pair in set(own))
    best = defaultdict(int)
    for (i, _), count in held.items():
        best[i] = max(best[i], count)
    return [
        (*size, len(own), sum(held[p] == best[p[0]] for p in own), sum(held[p] for p in own), group)
        for size, own, group in zip(sizes, links, groups, strict=True)
    ]


def random_text(seed: int, count: int) -> str:
    chance = random.Random(seed)
    return "".join(chance.choice([" ", " the", "ing", "é", "\n", "12", "中文", "Xq", "</s>", "  "]) for _ in range(count))


def test_documents_equal_the_plain_computation(spark, files, monkeypatch):
    path, vocabulary, model = files
    texts = [None, "", " ", "the end", "the end", "a▁b", "<|endoftext|> <unk>", *(random_text(seed, 12) for seed in range(40)), random_text(99, 900)]
    docs = spark.createDataFrame([(i % 45, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, links string")
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 2000)
    expected = sorted((i % 45, *row) for i, row in enumerate(plain(texts, path, model)))
    assert sorted(map(tuple, alignment.align_documents(docs.repartition(3), vocabulary, model).collect())) == expected
    monkeypatch.setattr(alignment, "RANGE", 60)  # cuts the longest texts into dozens of ranges
    assert sorted(map(tuple, alignment.align_documents(docs, vocabulary, model).collect())) == expected


def test_neighbouring_fragments_join_in_any_order(files):
    own = alignment.Aligner(*files[1:])
    a, b = own.encode(random_text(5, 400) + "ab" * 300)
    ends = [np.append(0, np.cumsum(sizes[ids])) for sizes, ids in zip(own.sizes, (a, b), strict=True)]
    limits = [np.searchsorted(e[1:], np.arange(0, ends[0][-1] + 7, 7), "right") for e in ends]
    parts = [own.fragment(a[i:j], b[k:m], ends[0][i], ends[1][k]) for i, j, k, m in zip(limits[0], limits[0][1:], limits[1], limits[1][1:], strict=False)]
    whole, chance = own.align(a, b), random.Random(3)
    assert len(parts) > 100
    while len(parts) > 1:
        at = chance.randrange(len(parts) - 1)
        parts[at : at + 2] = [own.join(*parts[at : at + 2])]
    joined = own.finish(parts[0])
    assert joined.written == whole.written and joined.counts.tolist() == whole.counts.tolist()
    assert sorted(joined.links.tolist()) == sorted(whole.links.tolist())


def test_odd_documents(odd_documents, no_documents, files):
    path, vocabulary, model = files
    rows = [r for r in odd_documents.collect() if len(r.text or "") < 1000]
    found = alignment.align_documents(odd_documents.where("coalesce(length(text), 0) < 1000"), vocabulary, model).collect()
    expected = [(r.doc_id, *x) for r, x in zip(rows, plain([r.text for r in rows], path, model), strict=True)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert alignment.align_documents(odd_documents, vocabulary, model).count() == odd_documents.count()
    assert alignment.align_documents(no_documents, vocabulary, model).count() == 0
