"""Importance resampling, the filter audit and the subword classifier against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from odd_texts import TEXTS, documents, empty

from registry_geo.llm import filter_audit, importance_resampling, subword_classifier

WORDS = ["bridge", "river", "Élan", "the", "a", "of", "winter", "12", "x9"]


def some_texts(count, seed=4):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randrange(60))) + rng.choice([".", "", " & co", " ABC"]) for _ in range(count)]


def buckets_of(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)


def plain_resampling(texts, target):
    found = [buckets_of(t) for t in texts]
    s, t = Counter(b for f, _ in found for b in f), Counter(b for x in target for b in buckets_of(x)[0])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = {}
    for i, (features, _) in enumerate(found):
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    enough = sorted((i for i, (_, n) in enumerate(found) if n >= 20), key=lambda i: (-rows[i][2], i))
    ranks = {i: r + 1 for r, i in enumerate(enough[:25 * len(enough) // 100])}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("frequent", [60_000, 5])
def test_resampling(spark, monkeypatch, frequent):
    monkeypatch.setattr(importance_resampling, "frequent_features",
                        lambda docs, plain=importance_resampling.frequent_features: plain(docs, frequent))
    texts, target = TEXTS + some_texts(150), ["the river of winter", None, "bridge bridge"]
    rows = importance_resampling.resample(documents(spark, texts), documents(spark, target)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == plain_resampling(texts, target)


def test_resampling_of_empty_tables_and_repeated_rows(spark):
    assert importance_resampling.resample(empty(spark), documents(spark)).count() == 0
    docs = documents(spark, some_texts(40))
    rows = importance_resampling.resample(docs.union(docs), empty(spark)).collect()
    assert len(rows) == 80
    ranks = sorted(r.rank for r in rows if r.rank)
    assert ranks == list(range(1, sum(r.n_features >= 39 for r in rows) // 4 + 1))


def plain_audit(rows, labels):
    """``rows`` are (doc_id, text, source)."""
    fails = []
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": i is not None and any(k is not None and k < i and (t or "") == text for k, t, _ in rows)}
        fails.append((i, source or "", {k for k, v in failed.items() if v}))
    expected = {}
    for order in map("".join, permutations("ABCDE")):
        for part in {p for _, p, _ in fails}:
            left = [(i, f) for i, p, f in fails if p == part]
            for step, letter in enumerate(order):
                gone, earlier = [i for i, f in left if letter in f], [f for _, p, f in fails if p == part and set(order[:step]) & f]
                left = [(i, f) for i, f in left if letter not in f]
                expected[part, order, step + 1] = [
                    len(left), len(gone), sum(letter in f for f in earlier), sum(p == part and f == {letter} for _, p, f in fails),
                    sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone)]
    share = Counter()
    for (part, order, step), row in expected.items():
        share[part, order[step - 1]] += row[1]
    return {key: (*row, share[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}


def test_filter_audit(spark):
    texts = TEXTS + some_texts(60) + [" ".join(f"w{i}" for i in range(80)) + end for end in ("", "", " #", " ABCDEFGHIJKLMNOPQRSTUVWXYZ")]
    rows = [(i, t, [None, "a", "b"][i % 3]) for i, t in enumerate(texts)]
    rows += [rows[3], (None, "Word", "a"), (5, "another text under the same id", "b")]
    labels = {i: (i % 2, i % 5 == 0) for i in range(0, 70, 2)}
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    marks = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] * 2 + [(None, 1, 1), (1, None, None)],
                                  "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(df, marks).collect()}
    assert found == plain_audit(rows, labels)
    assert filter_audit.audit(df.where("false"), marks).count() == 0


def test_words_across_blocks_count_once(monkeypatch):
    pieces = [(t or "").encode()[:3_000] for t in TEXTS]
    whole = [filter_audit.measure(p) for p in pieces]
    assert [w[:2] for w in whole] == [(len(p.split()), len(set(p.split()))) for p in pieces]
    for block in (1, 7):
        monkeypatch.setattr(filter_audit, "BLOCK", block)
        assert [filter_audit.measure(p) for p in pieces] == whole


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(8)
    good = [" ".join(rng.choices(WORDS, k=80)) for _ in range(150)]
    bad = [" ".join(w + "!!" for w in rng.choices(WORDS, k=80)).upper() for _ in range(75)]
    bad += [" ".join([rng.choice(WORDS)] * 70) for _ in range(75)]
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(5, None), (None, 1)], "doc_id long, quality int")
    rows = subword_classifier.classify(documents(spark, good + bad + TEXTS), labels).collect()
    assert len(rows) == 300 + len(TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    judged = [r.predicted == (r.doc_id < 150) for r in rows if r.held_out and r.doc_id < 300]
    assert len(judged) > 40 and np.mean(judged) > 0.95
    assert subword_classifier.classify(empty(spark), labels).count() == 0


def test_scorer_equals_the_mean_over_all_features(monkeypatch):
    monkeypatch.setattr(subword_classifier, "BLOCK_WORDS", 50)
    monkeypatch.setattr(subword_classifier, "MAX_KNOWN", 60)
    log_odds = np.random.default_rng(3).normal(size=1 << subword_classifier.HASH_BITS)
    scorer = subword_classifier.Scorer(log_odds)
    for text in TEXTS + some_texts(20):
        used, shares = subword_classifier.features(text)
        assert math.isclose(scorer.score(text), 1 / (1 + math.exp(-float(shares @ log_odds[used]))), rel_tol=1e-4)
