"""Every token lies in one piece, and windows are full."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np

from loglens.llm import bpe, packing

VOCABULARY = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def check(rows, ids_of):
    """Pieces rebuild the documents, and sequences have no gaps and no padding."""
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for document, start, length, crc, total, sequence, offset, size, step in rows:
        assert total == len(ids_of[document])
        assert crc == zlib.crc32(ids_of[document][start : start + length].tobytes())
        by_document[document].append((start, length))
        by_sequence[sequence].append((offset, length, size, step))
    for pieces, total in [(sorted(p), len(ids_of[d])) for d, p in by_document.items()] + [(sorted(x[:2] for x in p), p[0][2]) for p in by_sequence.values()]:
        at = 0
        for start, length in pieces:
            assert start == at and length > 0
            at += length
        assert at == total
    assert by_document.keys() == ids_of.keys()
    assert all(p[0][2].bit_count() == 1 and p[0][2] <= 4096 for p in by_sequence.values())
    return by_sequence


def test_random_documents_fill_their_windows():
    chance = np.random.default_rng(5)
    ids_of = {i: chance.integers(49_000, size=int(n), dtype=np.uint32) for i, n in enumerate(chance.lognormal(6, 1.2, 3000) + 1)}
    packer = packing.Packer(1 << 33)
    for document, ids in ids_of.items():
        packer.add(document, ids.tobytes())
    packer.finish()
    sequences = check(packer.pieces, ids_of)
    steps = defaultdict(lambda: [0, set()])
    for pieces in sequences.values():
        steps[pieces[0][3]][0] += pieces[0][2]
        steps[pieces[0][3]][1].add(pieces[0][2])
    full = packing.STEP_WINDOWS * packing.TIERS[-1]
    assert sum(tokens != full for tokens, _ in steps.values()) <= len(packing.TIERS)
    assert all(tokens <= full for tokens, _ in steps.values())


def test_documents(odd_documents, no_documents):
    docs = odd_documents.dropDuplicates(["doc_id"])
    own = bpe.encoder(VOCABULARY)
    ids_of = {r.doc_id: np.array([*own.encode(r.text), packing.END_OF_DOCUMENT], np.uint32) for r in docs.collect()}
    check([tuple(r) for r in packing.pack_documents(docs, VOCABULARY).collect()], ids_of)
    assert packing.pack_documents(no_documents, VOCABULARY).count() == 0
