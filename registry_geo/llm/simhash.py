"""Near duplicates by SimHash, searched with Golay-code hashing.

A fingerprint is cut into three segments. Where two fingerprints differ in at most
two bits, at least one segment is equal and any other differs in at most two bits.
The perfect binary Golay code maps 23 bits to nearby codewords such that any two
words within two bits of each other share one. Keys made of one whole segment and a
codeword of the next therefore meet for every pair within two bits; the full
fingerprints are compared after the join.

Keys that many fingerprints share are not paired. There each fingerprint lists the
65 values within one bit of it: fingerprints within two bits of each other meet in
one of them, and all that meet are within two bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.llm.components import components
from registry_geo.session import fresh_work_dir, read_table

SHINGLE = 3
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, bits
CROWDED = 32  # fingerprints under one key that are still paired with each other
WORD_BITS, CHECK_BITS = 23, 11
GENERATOR = 0b110001110101  # of the Golay code, degree 11


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of division by the generator."""
    rest = words.copy()
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return rest


def _correctable() -> np.ndarray:
    """For each remainder the error of at most three bits that causes it; the code is perfect."""
    bits = [0, *(1 << i for i in range(WORD_BITS))]
    errors = np.unique(np.array([a | b | c for a in bits for b in bits for c in bits], dtype=np.int64))
    table = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    table[_syndromes(errors)] = errors
    return table


ERRORS = _correctable()
REMAINDERS = _syndromes(np.arange(1 << 12, dtype=np.int64) << CHECK_BITS)  # of the upper 12 bits; the lower 11 are their own


def codewords(words: np.ndarray) -> np.ndarray:
    """The 12-bit numbers of the codewords nearest to each 23-bit word and its 23 neighbours, by row."""
    near = words[:, None] ^ np.concatenate([[0], 1 << np.arange(WORD_BITS, dtype=np.int64)])
    remainders = REMAINDERS[near >> CHECK_BITS] ^ (near & (1 << CHECK_BITS) - 1)
    return (near ^ ERRORS[remainders]) >> CHECK_BITS


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64 bits, each set where over half of the shingles' hashes have it; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle, len(words)) - 1:] - 1
    first = np.concatenate([[0], ends[:-1]])[:len(last)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())], "<u8")
    total = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fp); ``fp`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def golay_keys(prints: DataFrame) -> DataFrame:
    """(key, fp, node): the keys under which each fingerprint is filed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column("fp").to_numpy().view(np.uint64)
            cut = [((fp >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
            for i, exact in enumerate(cut):
                keys = np.sort(codewords(cut[(i + 1) % len(cut)]), axis=1)
                row, column = np.nonzero(np.diff(keys, axis=1, prepend=-1))
                key = (i << 34 | exact[row] << 12 | keys[row, column])
                yield pa.record_batch([pa.array(key), *(pc.take(batch.column(c), pa.array(row)) for c in ("fp", "node"))],
                                      ["key", "fp", "node"])

    return prints.select("fp", "node").mapInArrow(run, "key long, fp long, node long")


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (fp, node) within ``max_bits`` (at most 2) bits.

    Under a crowded key, links lead to the smallest node within reach instead of
    to every neighbour; which nodes are connected is the same.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the Golay keys cover at most two differing bits")
    spark = prints.sparkSession
    path = fresh_work_dir(spark, "golay")
    golay_keys(prints).write.parquet(path)
    keys = spark.read.parquet(path)
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    filed = keys.join(shared, "key")
    few = filed.where(F.col("n") <= CROWDED).select("key", "fp", "node")
    pairs = few.alias("x").join(few.alias("y"), "key").where("x.node < y.node").where(
        F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits)
    pairs = pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    if max_bits == 0:
        return pairs

    crowded = filed.where(F.col("n") > CROWDED).select("fp", "node").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    within_one = crowded.select("node", "fp", F.explode(flips).alias("flip"))
    if max_bits == 1:
        within_one = within_one.join(crowded.select(F.col("fp").alias("other"), F.col("node").alias("top")),
                                     F.col("other") == F.col("fp").bitwiseXOR(F.col("flip")))
        return pairs.union(within_one.where("node <> top").select("node", "top"))
    middle = within_one.select("node", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
    tops = middle.groupBy("middle").agg(F.min("node").alias("top"), F.count("*").alias("n")).where("n > 1")
    return pairs.union(middle.join(tops, "middle").where("node <> top").select("node", "top").distinct())


def near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest id reachable over fingerprints that differ in
    at most ``max_bits`` bits. Null, empty and blank texts share the fingerprint zero.
    Equal fingerprints are merged before the search, so copies cost nothing there.
    Rows that repeat an id and text come out as often as they came in.
    """
    spark = docs.sparkSession
    path = fresh_work_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    rows = spark.read.parquet(path)
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null")
    grouped = components(near_links(distinct, max_bits))
    named = distinct.join(grouped, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copies(read_table(spark, tables_dir, "documents"))
