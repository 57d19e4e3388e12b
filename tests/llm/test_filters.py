"""Quality rules, licences, URL rules and personal data."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pytest
from odd_texts import TEXTS, documents, empty
from pyspark.sql import functions as F

from registry_geo.llm import license_scan, personal_data, quality_rules, url_rules


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    passages = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(passages)
    covered = {i + k for i, p in enumerate(passages) if counts[p] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)),
            len(re.findall(r"[#*$%&|<>]", text or "")))


def test_ledger_measures_like_plain_python(spark):
    rows = quality_rules.ledger(documents(spark)).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols) for r in rows}
    assert found == {i: plain_measures(t) for i, t in enumerate(TEXTS)}
    assert quality_rules.ledger(empty(spark)).count() == 0


def test_ablation_counts_rejections_by_one_rule_alone(spark):
    few, symbols, letters = (quality_rules.BITS[r] for r in ("few_words", "symbols", "few_letters"))
    entries = spark.createDataFrame([(0,), (few,), (few | symbols,), (symbols,), (symbols,), (letters,)], "failures int")
    policy = quality_rules.Policy("test", ("few_words", "symbols"))
    found = {r.rule: (r.failed, r.rejected_alone) for r in quality_rules.ablation(entries, policy).collect()}
    assert found == {"few_words": (2, 1), "symbols": (3, 2)}
    assert entries.where(quality_rules.passes(policy)).count() == 2


@pytest.mark.parametrize(("line", "license_"), [
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("This work is LICENCED under Creative Commons Attribution-ShareAlike 4.0", "CC-BY-SA-4.0"),
    ("Released under the MIT license", "MIT"),
    ("He lost his driving licence.", None),
])
def test_notices(spark, line, license_):
    docs = documents(spark, [f"Some text.\n{line}", line])
    first, alone = license_scan.scan_licenses(docs, license_scan.known_licenses(spark)).orderBy("doc_id").collect()
    assert (first.notices, first.whole_text) == ([license_] if license_ else [], None)
    assert alone.whole_text == license_


def test_whole_license_text_with_other_wrapping_and_owner(spark):
    text = "Copyright (c) 2001 Somebody\n\n" + license_scan.TEXTS["MIT"].replace("\n", " ").upper()
    rows = license_scan.scan_licenses(documents(spark, [text, None, ""]), license_scan.known_licenses(spark)).collect()
    assert {r.doc_id: r.whole_text for r in rows} == {0: "MIT", 1: None, 2: None}


def test_full_texts_below_a_title_and_an_owner(spark):
    folder = Path(license_scan.__file__).with_name("licenses")
    texts = license_scan.TEXTS | {f.stem: f.read_text() for f in folder.iterdir()}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"} <= set(texts)
    titled = [f"{title}\n\nCopyright (c) 2001 Somebody\n\n{license_scan.TEXTS[name]}" for title, name in (
        ("MIT License", "MIT"), ("The MIT License (MIT)", "MIT"), ("BSD 3-Clause License", "BSD-3-Clause"))]
    owned = texts["BSD-3-Clause"].replace("the copyright holder nor", "Some Company, Inc. nor").replace("3. ", "* ").replace("2. ", "* ").replace("1. ", "* ")
    docs = documents(spark, [*texts.values(), *titled, owned, "Licensed under the MIT License\n"])
    rows = license_scan.scan_licenses(docs, license_scan.known_licenses(spark)).orderBy("doc_id").collect()
    assert [r.whole_text for r in rows] == [*texts, "MIT", "MIT", "BSD-3-Clause", "BSD-3-Clause", "MIT"]


def test_url_rules(spark):
    urls = {
        "http://a.example.net/en/1": ("example.net/en/", "allow"), "http://EXAMPLE.net/fr": ("net/", "block"),
        "http://example.net": (None, None), "http://notexample.net/en/": ("net/", "block"),
        "https://x.org/fr/?q=/de/": ("org/fr/", "allow"), "http://x.org/?u=/fr/": (None, None),
        "https://example.com/de/1#x": ("example.com/de/", "block"), "https://casino.example.org/a": (None, "block"),
        "no url": (None, None), None: (None, None),
    }
    host, path = url_rules.host_and_path(F.col("url"))
    pages = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host.alias("host"), path.alias("path"))
    judged = pages.join(url_rules.judge_urls(pages, url_rules.rule_table(spark)), ["host", "path"], "left")
    assert {r.url: (r.rule, r.verdict) for r in judged.collect()} == urls


def test_hosts_of_every_junk_category_are_blocked(spark):
    hosts = ["free-bets.example.org", "spam-farm.example", "www.cheap-pills.example", "hot.escorts.example", "x.adnxs.com", "my.casino:80"]
    fine = ["alphabets.example", "antispam.example", "example.org"]
    pages = spark.createDataFrame([(h, "/a") for h in hosts + fine] + [("example.org", "/wiki/spam-and-pills")], "host string, path string")
    judged = url_rules.judge_urls(pages, url_rules.rule_table(spark)).collect()
    assert {(r.host, r.verdict) for r in judged} == {(h, "block") for h in hosts}


def test_personal_data_is_found_and_redacted(spark):
    # Made up for the test: none of these belongs to anyone.
    texts = {
        "a@b.co+d@e.fr.": "<email><email>.", "é🙂 1.2.3.4.5 and 1.2.3.400": "é🙂 <ip>.5 and 1.2.3.400",
        "card 4111-1111 1111 1111, 4111 1111 1111 1112": "card <card>, 4111 1111 1111 1112",
        "+1 (017) 555-7713 or +1 2": "<phone> or +1 2", "": "",
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" end': 'token = "<secret>" end',
        "7" * 20_000: "7" * 20_000, "plain words only": "plain words only",
    }
    docs = documents(spark, [*texts, None])
    found = personal_data.find_spans(docs, personal_data.learn(docs), "text")
    text = personal_data.redact(F.col("text"), F.concat("email", "ip", "card", "phone", "learnt"))
    assert [r[0] for r in found.orderBy("doc_id").select(text).collect()] == [*texts.values(), None]
    assert personal_data.learn(empty(spark)) == "0" * 2 ** personal_data.FEATURES


def test_overlapping_personal_data_is_redacted_to_the_largest_end(spark):
    # Made up for the test: a test card number after a private address.
    docs = documents(spark, ["from 192.168.1.91 4111 1111 1111 1111 paid"])
    found = personal_data.find_spans(docs, "0" * 2 ** personal_data.FEATURES, "text")
    assert found.select(personal_data.redact(F.col("text"), F.concat("email", "ip", "card", "phone"))).first()[0] == "from <ip> paid"


def test_labelers_that_agree_are_trusted():
    real = personal_data.labeler_reliability({0b000: 900, 0b111: 80, 0b110: 15, 0b001: 40})
    assert real[0b111] > 0.95 and real[0b110] > 0.5 > real[0b001] > real[0b000]


def test_very_many_matches_in_one_text(spark):
    # Addresses made up for the test. Work that grew with the square of their number would take hours.
    rng = random.Random(6)
    parts = [rng.choice(["é🙂 ", "x" * 40 + " ", ", "]) + f"10.{i % 256}.{i // 256 % 256}.7" for i in range(60_000)]
    text, places, at = "".join(parts) + " end", [], 0
    for part in parts:
        start = at + len(part) - len(part.split(" ")[-1])
        at += len(part)
        places.append((start, at))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = personal_data.find_spans(df, "0" * (1 << personal_data.FEATURES), "text").select(
        "ip", personal_data.redact(F.col("text"), F.col("ip")).alias("redacted")).first()
    assert [(s.start, s.end) for s in found.ip] == places
    assert found.redacted == "".join(p[:p.index("10.")] + "<ip>" for p in parts) + " end"


def test_redaction_merges_overlapping_spans(spark):
    rng = random.Random(7)
    text = "".join(rng.choice("ab é🙂") for _ in range(5_000))
    for count in (0, 1, 70, 300):
        spans = []
        for _ in range(count):
            start = rng.randrange(len(text))
            spans.append(("k", start, min(len(text), start + rng.choice([1, 5, 40, 1_500 if count == 1 else 9]))))
        expected, reach = "", 0
        for kind, start, end in sorted(spans, key=lambda s: s[1:]):
            if start >= reach:
                expected += text[reach:start] + f"<{kind}>"
            reach = max(reach, end)
        df = spark.createDataFrame([(text, spans)], f"text string, spans {personal_data.SPAN}")
        assert df.select(personal_data.redact(F.col("text"), F.col("spans"))).first()[0] == expected + text[reach:]
