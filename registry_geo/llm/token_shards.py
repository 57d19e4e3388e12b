"""Compressed token-id shards with random access.

Documents are encoded in ascending id order and stored in blocks. Each block has a
Re-Pair grammar of its own: frequent neighbouring ids are replaced by a new symbol,
again and again. A block keeps its rules, the length that each expands to and the
shortened sequence, so any range of ids is decoded without expanding the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_geo.llm.chunk_tokens import ID_BYTES, chunk_encoder, tokenizer_path
from registry_geo.session import fresh_work_dir, read_table

END_ID = 2
FIRST_RULE = 50_257  # ids below it are tokens
BLOCK_IDS = 1_000_000  # a block ends with the document that reaches this many ids
RULES_PER_PASS = 2_000
MAX_PASSES = 6
MIN_GAIN = 0.02  # of the sequence; a pass that saves less is the last

BLOCK_COLUMNS = ["shard", "block", "n_ids", "doc_ids", "doc_ends", "rules", "lengths", "symbols"]
BLOCK_KINDS = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
BLOCK_SCHEMA = ("shard int, block int, n_ids long, doc_ids binary, doc_ends binary, rules binary, lengths binary, "
                "symbols binary")


def frequent_pairs(symbols: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``most`` frequent neighbouring pairs, the places where they stand, and the pair's number at each place.

    Pairs are counted in hashed bins, and a bin stands for the first pair found in
    it. A pair that shares its bin waits for a later pass; no id is ever lost.
    """
    left, right = symbols[:-1], symbols[1:]
    bins = (left * np.uint32(1_000_003) + right * np.uint32(8_191) & np.uint32(0xFFFFF)).astype(np.int64)
    counts = np.bincount(bins, minlength=0x100000)
    top = np.flatnonzero(counts >= 8)
    if len(top) > most:
        top = top[np.argpartition(counts[top], -most)[-most:]]
    # The narrowest type keeps this table in the processor's cache.
    number = np.full(0x100000, -1, dtype=np.int16)
    number[top] = np.arange(len(top))
    at = number[bins]
    places = np.flatnonzero(at >= 0)
    at = at[places]
    first = np.zeros(len(top), dtype=np.int64)
    first[at[::-1]] = places[::-1]
    pairs = np.stack([left[first], right[first]], axis=1)
    same = (left[places] == pairs[at, 0]) & (right[places] == pairs[at, 1])
    return pairs, places[same], at[same]


def compress(ids: np.ndarray, first_rule: int = FIRST_RULE) -> tuple[np.ndarray, np.ndarray]:
    """(rules, symbols): rule ``i`` stands for symbol ``first_rule + i`` and holds two earlier symbols."""
    symbols, rules = ids.astype(np.uint32), np.empty((0, 2), dtype=np.uint32)
    room = max(0, 0x10000 - first_rule) or RULES_PER_PASS * MAX_PASSES  # symbols then fit 16 bits
    for _ in range(MAX_PASSES):
        most = min(RULES_PER_PASS, room - len(rules))
        if len(symbols) < 2 or most <= 0:
            break
        pairs, places, numbers = frequent_pairs(symbols, most)
        if not len(places):
            break
        # Of overlapping pairs every second one is replaced, counted from the start of their run.
        run_start = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) > 1, places, 0))
        every_second = (places - run_start) % 2 == 0
        chosen = places[every_second]
        before = len(symbols)
        symbols[chosen] = first_rule + len(rules) + numbers[every_second].astype(np.uint32)
        keep = np.ones(before, dtype=bool)
        keep[chosen + 1] = False
        symbols = symbols[keep]
        rules = np.concatenate([rules, pairs])
        if len(chosen) < MIN_GAIN * before:
            break
    return rules, symbols


def expansion_lengths(rules: np.ndarray, first_rule: int = FIRST_RULE) -> np.ndarray:
    """How many ids each rule expands to."""
    lengths: list[int] = []
    for pair in rules.tolist():
        lengths.append(sum(lengths[s - first_rule] if s >= first_rule else 1 for s in pair))
    return np.array(lengths, dtype=np.uint32)


def expand(rules: np.ndarray, symbols: np.ndarray, first_rule: int = FIRST_RULE) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (ruled := symbols >= first_rule).any():
        places = np.cumsum(np.where(ruled, 2, 1)) - 1
        wider = np.empty(places[-1] + 1, dtype=np.uint32)
        pairs = rules[symbols[ruled] - first_rule]
        wider[places[~ruled]] = symbols[~ruled]
        wider[places[ruled] - 1], wider[places[ruled]] = pairs[:, 0], pairs[:, 1]
        symbols = wider
    return symbols


def decode(rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, start: int = 0, stop: int | None = None,
           first_rule: int = FIRST_RULE) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block; only the symbols that cover them are expanded, each rule once."""
    sizes = np.concatenate([np.ones(first_rule, dtype=np.int64), lengths])[symbols]
    ends = np.cumsum(sizes)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    if stop <= start:
        return np.empty(0, dtype=np.uint32)
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    symbols, sizes, begins = symbols[a:b], sizes[a:b], (ends - sizes)[a:b]

    # A table of all tokens and then of the ids of each rule in use; ``at`` is where a symbol's ids begin there.
    used = np.zeros(first_rule + len(rules), dtype=bool)
    used[symbols] = True
    used = np.flatnonzero(used[first_rule:])
    table = np.concatenate([np.arange(first_rule, dtype=np.uint32), expand(rules, (used + first_rule).astype(np.uint32), first_rule)])
    at = np.arange(first_rule + len(rules))
    at[first_rule + used] = first_rule + np.cumsum(lengths[used], dtype=np.int64) - lengths[used]
    skipped = int(begins[0])
    ids = table[np.repeat(at[symbols] - begins, sizes) + np.arange(skipped, skipped + int(sizes.sum()))]
    return ids[start - skipped:stop - skipped]


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every document and write the blocks as a Parquet table, one shard per task.

    A null or empty text is one end id. Rows are ordered by ``doc_id``; repeated
    rows are stored each time. A task that is run again replaces its own shard.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block = chunk_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(ID_BYTES, "little")
        doc_ids, ends, parts, size = [], [], [], 0

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            rules, symbols = compress(ids)
            narrow = "<u2" if not len(symbols) or symbols.max() < 0x10000 else "<u4"
            row = [shard, block, len(ids), np.array(doc_ids, "<i8").tobytes(), np.array(ends, "<i8").tobytes(),
                   rules.astype("<u4").tobytes(), expansion_lengths(rules).astype("<u4").tobytes(),
                   (b"2" if narrow == "<u2" else b"4") + symbols.astype(narrow).tobytes()]
            return pa.record_batch([pa.array([v], k) for v, k in zip(row, BLOCK_KINDS)], BLOCK_COLUMNS)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1))):
                ids += end
                parts.append(ids)
                size += len(ids) // ID_BYTES
                doc_ids.append(doc_id)
                ends.append(size)
                if size >= BLOCK_IDS:
                    yield packed()
                    doc_ids, ends, parts, size, block = [], [], [], 0, block + 1
        if parts:
            yield packed()

    ordered = docs.where("doc_id is not null").select("doc_id", "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(run, BLOCK_SCHEMA).write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    blocks = spark.read.parquet(path)
    # Places of the blocks: first among shards, of which there is one per task, then within each.
    sizes = blocks.select("shard", "block", "n_ids")
    earlier = (Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(*earlier)), F.lit(0)).alias("_shard"))
    within = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block").rowsBetween(*earlier))
    places = sizes.select("shard", "block", F.coalesce(within, F.lit(0)).alias("_block")).join(shards, "shard").select(
        "shard", "block", (F.col("_shard") + F.col("_block")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, ends = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["doc_ends"], "<i8")
                symbols = np.frombuffer(row["symbols"], "<u2" if row["symbols"][:1] == b"2" else "<u4", offset=1)
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                ids = decode(rules, np.frombuffer(row["lengths"], "<u4"), symbols).astype("<u4").tobytes()
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a * ID_BYTES:b * ID_BYTES]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch(
                    [pa.array(doc_ids), pa.array(starts + row["first"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    stored = blocks.select("shard", "block", "doc_ids", "doc_ends", "rules", "lengths", "symbols")
    return stored.join(places, ["shard", "block"]).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed shards and list what the files hold."""
    path = fresh_work_dir(spark, "token-shards")
    write_shards(read_table(spark, tables_dir, "documents"), path, tokenizer_path())
    return read_shards(spark, path)
