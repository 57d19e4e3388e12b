"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from odd_texts import documents, empty

GOOD = ("The committee met on Monday to discuss the new bridge, and most members agreed that the plan was sound. "
        "Work should begin before winter, when the river is low enough for the first supports to be set.")
# The address is made up for the test.
TEXTS = [GOOD, GOOD.upper(), GOOD + " Write to someone@mail.example.com.", None, "", "too short", "### $$$ " * 40]


def test_each_stage_takes_effect_and_keeps_the_columns(spark):
    docs = documents(spark, TEXTS)
    docs = docs.union(docs.where("doc_id = 2"))
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        docs = kept
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left[0] == [0, 1, 2, 2] and left[1] == [1, 2]
    assert "someone" not in "".join(r.text for r in docs.collect())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == set(left[-1])


def test_stages_accept_an_empty_table(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty(spark), "").count() == 0
