"""Exact copies, near copies and connected components against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import xxhash
from odd_texts import TEXTS, documents, empty

from registry_geo.llm import radix_dedup, simhash
from registry_geo.llm.components import components


def test_copy_groups(spark):
    found = {r.doc_id: r for r in radix_dedup.copy_groups(documents(spark)).collect()}
    plain = [(t or "").encode().lower() for t in TEXTS]
    assert len(found) == len(TEXTS)
    for i, text in enumerate(plain):
        same = [k for k, other in enumerate(plain) if other == text]
        row = found[i]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), i == max(same))
        assert row.text_sha256 == hashlib.sha256(text).hexdigest()
    assert radix_dedup.copy_groups(empty(spark)).count() == 0


def test_an_id_on_several_texts_keeps_them_apart(spark, monkeypatch):
    start = "the same first words of every text here, "
    rows = [(1, start + "then one end"), (1, start + "then two end"), (2, start + "then two end"), (3, "alone"), (3, start), (4, start)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = {(1, "one", 1, 1), (1, "two", 2, 2), (2, "two", 2, 2), (3, "alone", 3, 1), (3, "start", 4, 2), (4, "start", 4, 2)}
    texts = {"one": rows[0][1], "two": rows[1][1], "alone": "alone", "start": start}
    names = {hashlib.sha256(t.encode()).hexdigest(): n for n, t in texts.items()}
    found = lambda: {(r.doc_id, names[r.text_sha256], r.keep_id, r.group_size) for r in radix_dedup.copy_groups(docs).collect()}
    assert found() == expected
    monkeypatch.setattr(radix_dedup, "MAX_BROADCAST_BYTES", 100)  # too small for any row: all joins shuffle
    assert found() == expected


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    assert [simhash.fingerprint(t) for t in TEXTS] == [plain_fingerprint(t) for t in TEXTS]


def test_words_within_two_bits_share_a_codeword():
    rng = np.random.default_rng(5)
    words = rng.integers(0, 1 << 23, 3000)
    near = words ^ (1 << rng.integers(0, 23, 3000)) ^ (1 << rng.integers(0, 23, 3000))
    assert all(set(a) & set(b) for a, b in zip(simhash.codewords(words).tolist(), simhash.codewords(near).tolist()))


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_links_connect_all_within_two_bits_also_under_crowded_keys(spark):
    rng = random.Random(3)
    # Many values around one centre share their keys; the others lie apart or in chains.
    prints = {0x1234_5678_9ABC_DEF0 ^ (1 << rng.randrange(24)) ^ (1 << rng.randrange(24)) ^ (1 << rng.randrange(24)) for _ in range(400)}
    value = rng.getrandbits(64)
    for _ in range(60):
        prints.add(value)
        value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    prints |= {rng.getrandbits(64) for _ in range(50)}
    nodes = dict(enumerate(sorted(prints)))
    df = spark.createDataFrame([(i, int(np.uint64(p).view(np.int64))) for i, p in nodes.items()], "node long, fp long")
    found = {r.node: r.component for r in components(simhash.near_links(df)).collect()}
    links = [(a, b) for a in nodes for b in range(a) if (nodes[a] ^ nodes[b]).bit_count() <= 2]
    assert {n: found.get(n, n) for n in nodes} == roots(nodes, links)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(9, 9)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 100 for n in range(100, 161)} | {n: 7 for n in [7, *range(200, 260)]}


def test_near_copies_of_odd_rows(spark):
    rows = {r.doc_id: r for r in simhash.near_copies(documents(spark)).collect()}
    assert [rows[i].component_id for i in range(3)] == [0, 0, 0] and rows[0].fingerprint == "0" * 16
    assert rows[4].component_id == rows[16].component_id == 3
    assert simhash.near_copies(empty(spark)).count() == 0
