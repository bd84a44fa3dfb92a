"""The encoder against the tokenizers library, on words and whole texts."""

from __future__ import annotations

import os
import tracemalloc
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loglens.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
OWN = bpe.encoder(bpe.read_vocabulary(PATH))


def expected(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aeinrst'EÉéσΣß0 1.,!-\n\x1c 日"), max_size=40))
def test_ids_equal_the_librarys(text):
    assert OWN.encode(text) == expected(text)


@pytest.mark.parametrize("text", ["a<|endoftext|>b", "<|startoftext|><|endoftext|>", "<|ENDOFTEXT|>", "a" * 3000, "é"])
def test_special_strings_and_long_words(text):
    ids = expected(text)
    assert OWN.encode(text) == ids
    assert OWN.decode(ids) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_neighbours_stay_apart_exactly_when_merging_leaves_them():
    text_of = {i: t for i, t in OWN.text_of.items() if t.isascii() and t.islower() and t.removesuffix("</w>").isalpha()}
    chance = np.random.default_rng(1)
    left = [i for i, t in text_of.items() if not t.endswith("</w>")]
    right = [i for i, t in text_of.items() if t.endswith("</w>")]
    for a, b in zip(chance.choice(left, 2000).tolist(), chance.choice(right, 2000).tolist(), strict=True):
        word = text_of[a] + text_of[b].removesuffix("</w>")
        assert OWN.stay_apart(a, b) == (expected(word) == [a, b]), word


def test_documents(odd_documents, no_documents):
    vocabulary = bpe.read_vocabulary(PATH)
    texts = sorted((r.doc_id or -1, r.text or "") for r in odd_documents.collect())
    found = sorted(bpe.digest_encodings(odd_documents, vocabulary).collect(), key=lambda r: r.doc_id or -1)
    whole = sorted(bpe.encode_documents(odd_documents, vocabulary).collect(), key=lambda r: r.doc_id or -1)
    assert len(found) == len(whole) == len(texts)
    for (_, text), row, full in zip(texts, found, whole, strict=True):
        ids = expected(text)
        decoded = LIBRARY.decode(ids, skip_special_tokens=False)
        assert (full.ids, full.decoded) == (ids, decoded)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == sha256(decoded.encode()).hexdigest()
    assert bpe.digest_encodings(no_documents, vocabulary).count() == 0


def test_only_neighbours_on_the_way_are_compared():
    OWN.apart.clear()
    ids = OWN.encode_word("footballkeyboard")
    assert ids == expected("footballkeyboard")
    assert len(OWN.apart) == len(ids) - 1 == 1


def test_characters_newer_than_the_tables():
    # Made up: an unassigned character between letters and marks, alone and after listed ones.
    for text in ["a\U000e0fffb É!", "É日 ß", "\U000e0fff", "É\U000e0fff's É"]:
        assert bpe.has_unlisted(text) == ("\U000e0fff" in text)
        assert OWN.encode(text) == expected(text)


def test_an_encoder_holds_little_besides_its_entries():
    definition = bpe.read_vocabulary(PATH)
    tracemalloc.start()
    try:
        made = bpe.WordEncoder(definition)
        made.encode("É")
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 100 << 20


def test_remembered_neighbours_are_bounded():
    near = bpe.Neighbours(lambda left, right: left < right, 3)
    assert all(near[left << 32 | right] == (left < right) for left in range(4) for right in range(4))
    assert len(near) <= 3
