"""Fingerprints, covering masks and groups against brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash

from loglens.llm import simhash
from loglens.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(fingerprints):
    """Component number of each fingerprint, linking all pairs within two bits."""
    root = list(range(len(fingerprints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            root[max(find(i), find(j))] = min(find(i), find(j))
    return [find(i) for i in range(len(fingerprints))]


def test_every_pair_of_bits_is_left_out_by_some_mask():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    for a, b in combinations(range(64), 2):
        assert any(not mask & (1 << a | 1 << b) for mask in masks)


def test_links_connect_what_brute_force_connects(spark):
    chance = np.random.default_rng(3)
    values = {0, 1 << 63, (1 << 64) - 1}
    for centre in chance.integers(1 << 63, size=12).tolist():
        value = centre  # a chain of small steps, whose ends lie far apart
        for _ in range(12):
            values.add(value)
            for bit in chance.choice(64, int(chance.integers(1, 4)), replace=False).tolist():
                value ^= 1 << bit
    values = sorted(values)
    df = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fp bigint")
    roots = {r.node % (1 << 64): r.root for r in connected_components(simhash.link_fingerprints(df)).collect()}
    expected = groups(values)
    for i, j in combinations(range(len(values)), 2):
        same = values[i] in roots and roots[values[i]] == roots.get(values[j])
        assert same == (expected[i] == expected[j])


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_documents(odd_documents, no_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    texts = odd_documents.select("doc_id", "text").collect()
    assert sorted((r.doc_id or -1, r.fingerprint) for r in rows) == sorted(
        (t.doc_id or -1, f"{plain_fingerprint(t.text):016x}") for t in texts
    )
    prints = [int(r.fingerprint, 16) for r in rows]
    parts = groups(prints)
    for row, part in zip(rows, parts, strict=True):
        ids = [r.doc_id for r, p in zip(rows, parts, strict=True) if p == part and r.doc_id is not None]
        assert row.component_id == min(ids, default=None)
    assert simhash.near_duplicates(no_documents).count() == 0


def test_one_document_of_each_group_stays(odd_documents):
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    # The empty texts 0, 1 and 2 are copies, as are 5 and 6, and "one", which is stored twice under one id.
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == [-1, 0, 3, 4, 5, 7, 8, 9]


def test_ids_need_not_be_unique(spark):
    river, bridge = "the river runs past the old stone mill", "a bridge of copper and glass over the harbour"
    market, lantern = "every market day begins with bread and apples", "lanterns hang where the narrow street turns"
    rows = [(1, river), (2, river), (2, bridge), (5, market), (5, market), (None, market), (None, lantern), (None, lantern)]
    docs = spark.createDataFrame(rows * 2, "doc_id bigint, text string").repartition(3)
    kept = [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, river), (2, bridge), (5, market), (None, lantern)], key=str)
