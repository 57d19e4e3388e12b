"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule. A policy is a version name and the set of rules it
enforces: applying another version, or asking what each rule costs, reads only
the ledger's bits and never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.llm.text import NOT_SPACE, bind, words
from registry_geo.session import read_table

WINDOW = 8  # words in a repeated passage

#: Rules by name, in SQL; a rule is true where a document fails it. The order fixes
#: the bits, so new rules go at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "few_letters": "2 * n_letters < word_chars",
}
BITS = {name: 1 << i for i, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A version of the rules to enforce."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(BITS[name] for name in set(self.rules))


BASE = Policy("base", ("few_words", "repeated_passages"))
STRICT = Policy("2", tuple(RULES))


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in a ``window``-word passage that the text holds twice or more.

    Passages are compared by 64-bit hashes. Only texts with a repeat are sorted:
    equal hashes then stand side by side, and the start positions found give the
    union of the passages.
    """

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        starts = bind(placed, lambda p: F.array_sort(F.transform(
            F.filter(p, lambda x, i: (F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"])),
            lambda x: x["at"])))
        return bind(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - at, F.lit(window)))),
            F.lit(0), lambda total, n: total + n))

    def counted(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))

    def passages(ids: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(ids) - (window - 1)),
                           lambda i: F.xxhash64(F.slice(ids, i, window)))

    return F.when(F.size(tokens) <= window, 0).otherwise(
        bind(F.transform(tokens, lambda w: F.xxhash64(w)), lambda ids: bind(passages(ids), counted)))


def measures(text: Column) -> Column:
    """Everything the rules look at, as one struct."""
    text = F.coalesce(text, F.lit(""))

    def of_words(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.char_length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            repeated_words(tokens).cast("long").alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return F.struct(
        bind(words(text), of_words).alias("words"), bind(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace(text, r"[^\p{L}]+", "")).cast("long").alias("n_letters"),
    )


def ledger(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per document: its id, the measurements and ``failures``, the failed rules' bits.

    A null or empty text measures zero throughout and so fails ``few_words``.
    Other columns of ``docs`` are dropped unless named in ``keep``.
    """
    measured = docs.select("doc_id", *keep, measures(F.col("text")).alias("_measured")).select(
        "doc_id", *keep, "_measured.words.*", "_measured.n_symbols", "_measured.lines.*", "_measured.n_letters")
    failures = F.lit(0)
    for name, failed in RULES.items():
        failures = failures.bitwiseOR(F.when(F.expr(failed), BITS[name]).otherwise(0))
    return measured.withColumn("failures", failures)


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents failing it, and those only it rejects.

    Documents are first counted by their failure bits, so the work after one
    pass over the ledger is bounded by the number of bit patterns.
    """
    patterns = entries.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(BITS[r]).alias("bit")) for r in policy.rules])
    return (
        patterns.select("bits", "count", F.inline(rules))
        .groupBy("rule").agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("rejected_alone"))
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    rows = ledger(read_table(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STRICT).alias("kept"),
        "n_lines", "n_letters", "failures")
