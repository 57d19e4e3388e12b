"""Exact duplicates by radix partitioning on successive bytes.

A document's key is its length followed by its bytes. Groups start as everything
and are split by the next bytes of the key, more of them each time, until a group
holds one document or its bytes have ended; what is then still together is equal,
byte for byte. Groups are counted with map-side sums, so copies never gather in one
task, and documents that are alone leave after the first split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.session import bounded_broadcast, fresh_work_dir, read_table

FIRST_BYTES = 32
WIDER = 8  # each split takes so many times the bytes of the one before
MAX_BROADCAST_BYTES = 64_000_000
ROW_BYTES = 128  # of a group's row beside its digit


def normalise(texts: pa.Array) -> pa.Array:
    """UTF-8 bytes with only A to Z lower-cased; null counts as empty."""
    return pc.fill_null(pc.ascii_lower(texts), "").cast(pa.binary())


def describe(docs: DataFrame) -> DataFrame:
    """Per document: its id, length in bytes, first bytes, and the SHA-256 to report."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = normalise(batch.column(1))
            names = [hashlib.sha256(t.as_py()).hexdigest() for t in texts]
            yield pa.record_batch(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pc.binary_slice(texts, 0, FIRST_BYTES),
                 pa.array(names, pa.string())], ["doc_id", "size", "digit", "text_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, size long, digit binary, text_sha256 string")


def rest_of_texts(docs: DataFrame) -> DataFrame:
    """The documents' normalised bytes after the first ones.

    An id may stand on several texts, and ``docs`` then has each with the groups of all; a row is
    its text's own where ``text_sha256`` agrees.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = normalise(batch.column(3)).to_pylist()
            own = [hashlib.sha256(t).hexdigest() == name for t, name in zip(texts, batch.column(2).to_pylist())]
            rest = pa.array([t[FIRST_BYTES:] for t in texts], pa.binary())
            yield pa.record_batch([*batch.columns[:3], rest], ["doc_id", "group", "text_sha256", "rest"]).filter(pa.array(own, pa.bool_()))

    return docs.select("doc_id", "group", "text_sha256", "text").mapInArrow(
        run, "doc_id long, group long, text_sha256 string, rest binary")


def broadcast_rows(width: int) -> int:
    """How many rows with a digit of ``width`` bytes may be sent to every task."""
    return MAX_BROADCAST_BYTES // (width + ROW_BYTES)


def split(rows: DataFrame, width: int, *key: str) -> DataFrame:
    """The groups of two or more by ``key``: their size, and the largest id as the group's new name."""
    groups = rows.groupBy(*key).agg(F.count("*").alias("members"), F.max("doc_id").alias("last"))
    return bounded_broadcast(groups.where("members > 1"), broadcast_rows(width))


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts (A to Z compared in lower case; null is empty) the row with the
    largest id stays. Rows that repeat an id and text are copies of each other and
    come out as one; an id with several texts has a row for each. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    path = fresh_work_dir(spark, "radix")
    describe(docs).write.parquet(f"{path}/first")
    first = spark.read.parquet(f"{path}/first")

    shared = first.join(split(first, FIRST_BYTES, "size", "digit"), ["size", "digit"])
    shared.select("doc_id", "text_sha256", "size", "members", "last").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    done = [shared.where(F.col("size") <= FIRST_BYTES)]
    open_ids = bounded_broadcast(
        shared.where(F.col("size") > FIRST_BYTES).select("doc_id", "text_sha256", F.col("last").alias("group")).distinct(),
        broadcast_rows(0))
    state = rest_of_texts(docs.select(F.col("doc_id").cast("long"), "text").join(open_ids, "doc_id"))
    state.write.parquet(f"{path}/0")
    state, width, depth = spark.read.parquet(f"{path}/0"), FIRST_BYTES * WIDER, 0
    while not state.isEmpty():
        depth += 1
        keyed = state.select("doc_id", "text_sha256", "group", F.substring("rest", 1, width).alias("digit"),
                             F.substring("rest", width + 1, 2**31 - 1).alias("rest"))
        keyed.join(split(keyed, width, "group", "digit"), ["group", "digit"]).select(
            "doc_id", "text_sha256", "members", "last", "rest").write.parquet(f"{path}/{depth}")
        found = spark.read.parquet(f"{path}/{depth}")
        done.append(found.where(F.octet_length("rest") == 0))
        state = found.where(F.octet_length("rest") > 0).select("doc_id", "text_sha256", F.col("last").alias("group"), "rest")
        width *= WIDER

    copies = reduce(DataFrame.unionByName, [d.select("doc_id", "text_sha256", "members", "last") for d in done])
    copies = copies.groupBy("doc_id", "text_sha256").agg(F.max("last").alias("last"), F.max("members").alias("members"))
    keep_id = F.coalesce("last", "doc_id")
    return first.select("doc_id", "text_sha256").distinct().join(copies, ["doc_id", "text_sha256"], "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("members", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy group of every document."""
    return copy_groups(read_table(spark, tables_dir, "documents"))
