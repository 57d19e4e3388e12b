"""What each quality filter removes, in every order the filters could run in.

Texts are read once: a table-driven automaton over the UTF-8 bytes counts words,
capitals, code points and symbols, and the words it finds go into a hash table that
compares their bytes. What is kept per document is the set of filters it fails. All
orders are then worked out from the counts of these sets, never from the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.session import fresh_work_dir, read_table

#: The filters, by letter.
FILTERS = {
    "A": "fewer than 50 words",
    "B": "fewer than 65 distinct words in 100",
    "C": "more than 5 capitals in 100 characters",
    "D": "holds one of # $ % & * |",
    "E": "the same text as a document with a smaller id",
}
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 50, 65, 5

# What the automaton puts out for a byte; whether a word starts or ends also depends on its state.
IN_WORD, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8
OUTPUTS = np.array([
    IN_WORD * (b != 32 and not 9 <= b <= 13) | CAPITAL * (65 <= b <= 90)
    | CODE_POINT * (not 128 <= b < 192) | SYMBOL * (chr(b) in "#$%&*|") for b in range(256)], np.uint8)
BLOCK = 1 << 20  # bytes read at once


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals, code points and symbols of a text.

    The state between two bytes is whether a word is open, so blocks of any length
    can be read one after another.
    """
    words = capitals = points = symbols = 0
    distinct: set[bytes] = set()
    open_word, start = 0, 0
    for at in range(0, len(text), BLOCK):
        out = OUTPUTS[np.frombuffer(text, np.uint8, min(BLOCK, len(text) - at), at)]
        capitals += np.count_nonzero(out & CAPITAL)
        points += np.count_nonzero(out & CODE_POINT)
        symbols += np.count_nonzero(out & SYMBOL)
        inside = out & IN_WORD
        turns = (np.flatnonzero(np.diff(inside, prepend=np.uint8(open_word))) + at).tolist()
        if open_word:
            turns.insert(0, start)
        open_word = int(inside[-1])
        if open_word:
            start = turns.pop()
        distinct.update([text[a:b] for a, b in zip(turns[::2], turns[1::2])])
        words += len(turns) // 2
    if open_word:
        distinct.add(text[start:])
        words += 1
    return words, len(distinct), capitals, points, symbols


def failures(text: bytes) -> str:
    """Letters of the filters A to D that a text fails."""
    words, distinct, capitals, points, symbols = measure(text)
    failed = {"A": words < MIN_WORDS, "B": 100 * distinct < MIN_DISTINCT_PERCENT * words,
              "C": 100 * capitals > MAX_CAPITAL_PERCENT * points, "D": symbols > 0}
    return "".join(letter for letter, fails in failed.items() if fails)


def read_texts(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``part``, the filters it ``fails`` by itself, and a digest of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(2).cast(pa.binary())]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(map(failures, texts), pa.string()),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], ["doc_id", "part", "fails", "digest"])

    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    return docs.select(F.col("doc_id").cast("long"), part, "text").mapInArrow(
        run, "doc_id long, part string, fails string, digest binary")


def failing_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part and set of failed filters: how many documents (``n``), how many of them ``good`` and ``toxic``."""
    spark = docs.sparkSession
    path = fresh_work_dir(spark, "filter-audit")
    read_texts(docs).write.parquet(path)
    rows = spark.read.parquet(path)
    # Joined by digest and id, so a text with very many copies is no crowded key.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("_first", F.lit(True))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("_good"), F.max(F.col("toxic") == 1).alias("_toxic"))
    copied = F.col("doc_id").isNotNull() & F.col("_first").isNull()
    return (
        rows.join(firsts, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
        .groupBy("part", F.concat("fails", F.when(copied, "E").otherwise("")).alias("fails"))
        .agg(F.count("*").alias("n"), F.count_if("_good").alias("good"), F.count_if("_toxic").alias("toxic"))
    )


def all_orders(sets: DataFrame) -> DataFrame:
    """The effect of every step of every order of the filters, from the counts of ``failing_sets``."""
    letters = "".join(FILTERS)
    orders = ["".join(p) for p in permutations(letters)]
    fails, letter = F.col("fails"), F.col("_letter")
    steps = sets.withColumn("filter_order", F.explode(F.lit(orders))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    steps = steps.withColumn("_letter", F.substring("filter_order", F.col("step"), F.lit(1))).withColumn(
        "_earlier", F.expr("translate(fails, substring(filter_order, 1, step - 1), '') <> fails"))
    failing = F.contains(fails, letter)
    removed = failing & ~F.col("_earlier")

    def total(count: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(count)).otherwise(0))

    return steps.groupBy("part", "filter_order", "step").agg(
        total("n", ~failing & ~F.col("_earlier")).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", failing & F.col("_earlier")).alias("redundant"),
        total("n", fails == letter).alias("unique_fails"),
        total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        F.sum(F.when(failing, F.col("n") * (len(orders) / F.length(fails)).cast("long")).otherwise(0)).alias("shapley"),
    )


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (the source; null is the empty string), order of the filters and step.

    ``kept``, ``removed`` and ``redundant`` (failing, but gone before) follow the order;
    ``unique_fails`` counts documents that fail only this step's filter; ``good_lost`` and
    ``toxic_lost`` count removed documents by their labels; ``shapley`` sums what the
    filter removes over all orders.

    A null text counts as empty. A null id is smaller than no other, and no other is
    smaller than it. Of repeated labels for one id any that is set counts. An empty table
    gives an empty result.
    """
    return all_orders(failing_sets(docs, labels))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents, by source."""
    return audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
