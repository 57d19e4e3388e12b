"""Prepare a document table for training: filter, deduplicate, redact and pack.

Each stage takes (spark, docs, tables_dir) and works on everything the one before
kept. All but the last return the columns of ``docs``; the last returns the pieces
of documents with their places in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.llm import packing, personal_data, quality_rules, radix_dedup, simhash
from registry_geo.llm.chunk_tokens import tokenizer_path
from registry_geo.session import bounded_broadcast, fresh_work_dir, read_table

MAX_BROADCAST_IDS = 2_000_000


def drop_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; rows without an id stay."""
    return docs.join(bounded_broadcast(dropped.select("doc_id"), MAX_BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def whole_rows(docs: DataFrame) -> DataFrame:
    """Id and text beside the whole row, so that no name an operator adds can clash."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule; null and empty texts do."""
    entries = quality_rules.ledger(whole_rows(docs), "_row")
    return entries.where(quality_rules.passes(quality_rules.STRICT)).select("_row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, of the largest id, for each text; of rows that share an id one stays."""
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    if not repeated.isEmpty():
        again = docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
        docs = drop_ids(docs, repeated).unionByName(again)
    return drop_ids(docs, radix_dedup.copy_groups(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, of the smallest id, for each group of near copies."""
    return drop_ids(docs, simhash.near_copies(docs).where("component_id <> doc_id"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by the names of their kinds."""
    found = personal_data.find_spans(whole_rows(docs), personal_data.learn(docs), "text", "_row")
    text = personal_data.redact(F.col("text"), F.concat("email", "ip", "card", "phone", "learnt"))
    rows = found.select("_row", text.alias("_text"))
    new = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast("long")}
    return rows.select([new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all documents in training sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", filter_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written before the next reads it."""
    path = fresh_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return STAGES[-1][1](spark, docs, tables_dir)
