"""Encoding with pieces: ids as the library gives them, and true places in the text."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece
from hashlib import sha256

from loglens.llm import pieces
from loglens.llm.queries import piece_model

# Made up: characters that models treat in different ways.
CHARACTERS = "ab <>/s\n\t▁é中𝄞 0129einthó\x00s"
FOLDED = "ab  ﬁＡ①\t\n é é　 한한㍿​\x01がが"


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=piece_model())


@pytest.fixture(scope="module")
def own():
    return pieces.PieceEncoder(piece_model())


def random_texts(characters: str, count: int, longest: int = 30):
    chance = random.Random(1)
    return ["".join(chance.choice(characters) for _ in range(chance.randint(0, longest))) for _ in range(count)]


def test_ids_and_texts_equal_the_library(own, library):
    for text in [*random_texts(CHARACTERS, 3000), "x" * 5000, "ab" * 3000, "".join(random_texts("abcdefgh", 300))]:
        ids = own.encode(text)[0]
        assert ids.tolist() == library.encode(text), text
        assert own.decode(ids) == library.decode(ids.tolist()), text


def test_any_ids_decode_as_in_the_library(own, library):
    chance = random.Random(2)
    for _ in range(3000):
        ids = [chance.choice([0, 1, 2, chance.randint(3, 258), chance.randrange(32000)]) for _ in range(chance.randint(0, 6))]
        assert own.decode(np.array(ids, int)) == library.decode(ids), ids


def test_pieces_name_the_bytes_they_stand_for(own):
    for text in random_texts(CHARACTERS.replace("▁", ""), 1000):
        data = text.encode()
        ids, starts, ends = own.encode(text)
        places = list(zip(ids.tolist(), starts.tolist(), ends.tolist(), strict=True))
        for number, (piece, start, end) in enumerate(places):
            stands_for, covered = own.bytes_of[piece], data[start:end]
            if piece in own.byte_ids:
                assert stands_for in covered and len(covered.decode()) == 1
            else:
                assert covered == (stands_for if number else stands_for[1:])


def test_compiled_map_normalises_like_the_library():
    theirs = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    settings = pieces.read_fields(pieces.read_fields(theirs.serialized_model_proto())[3][0])
    normalise = pieces.Normaliser(settings)
    for text in random_texts(FOLDED, 3000, 12):
        normal, starts, ends = normalise(text)
        assert normal == theirs.normalize(text), text
        assert len(normal) == len(starts) == len(ends) and all(starts <= ends) and all(np.diff(ends) >= 0)
    normal, starts, ends = normalise("a ﬁ①")
    assert (normal, starts.tolist(), ends.tolist()) == ("▁a▁fi1", [0, 0, 1, 2, 2, 5], [0, 1, 2, 5, 5, 8])


def test_odd_documents(odd_documents, no_documents, library):
    found = pieces.digest_encodings(odd_documents, piece_model()).collect()
    rows = odd_documents.collect()
    assert len(found) == len(rows)
    expected = []
    for row in rows:
        ids = library.encode(row.text or "", add_eos=True)
        digests = [sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids))]
        expected.append((row.doc_id, len(ids), *digests, len((row.text or "").encode())))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert pieces.digest_encodings(no_documents, piece_model()).count() == 0


def test_encoded_documents_keep_ids_and_places_together(odd_documents):
    for row in pieces.encode_documents(odd_documents, piece_model()).collect():
        assert len(row.ids) == len(row.starts) == len(row.ends)


def test_ordinary_texts_are_joined_without_remembering_their_stretches(library):
    own = pieces.PieceEncoder(piece_model())
    text = "Made up: the cat sat, 12 times; straße 中𝄞ꙮ \x00 end."  # some characters have no entry
    assert own.encode(text)[0].tolist() == library.encode(text)
    assert not own.known
