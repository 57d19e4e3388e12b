"""Best-fit packing of documents into fixed-length training sequences.

Only the lengths decide how documents share sequences, and there are no more
lengths than tokens in a sequence. So the plan is made on the histogram of lengths:
best fit places whole counts of equal pieces at once. Each piece then takes the
slot that the plan holds for its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_geo.llm.chunk_tokens import ID_BYTES, chunk_encoder, tokenizer_path
from registry_geo.session import fresh_work_dir, read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def cut(n_tokens: int, limit: int) -> Iterator[tuple[int, int]]:
    """(start, end) of a document's pieces: full ones, after a shorter first one if needed."""
    end = (n_tokens - 1) % limit + 1 if n_tokens else 0
    start = 0
    while start < n_tokens:
        yield start, end
        start, end = end, end + limit


def encode_pieces(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document, each numbered (``nth``) among those of its length in its task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = chunk_encoder(tokenizer), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        end = end_id.to_bytes(ID_BYTES, "little")
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1))):
                ids += end
                for piece, (a, b) in enumerate(cut(len(ids) // ID_BYTES, limit)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a * ID_BYTES:b * ID_BYTES]), part, seen[b - a]))
                    seen[b - a] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def plan_slots(histogram: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int]]:
    """Runs of slots as (length, first rank, first sequence, offset), sorted.

    Ranks ``first rank``, ``first rank + 1``, ... of a length go to consecutive
    sequences at one offset, up to the next run. Longest pieces go first, each
    into the sequences with the least room that still takes it.
    """
    slots = []
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first sequence, count)
    rooms: list[int] = []  # sorted keys of open_runs
    sequences = 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if not open_runs[room]:
                insort(rooms, room)
            open_runs[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, total = 0, histogram[length]
        while rank < total:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = open_runs[room].pop()
                if not open_runs[room]:
                    rooms.pop(at)
            else:
                room, first = limit, sequences
                count = -(-(total - rank) // (limit // length))
                sequences += count
            taken = min(count, total - rank)
            slots.append((length, rank, first, limit - room))
            leave(room, first + taken, count - taken)
            leave(room - length, first, taken)
            rank += taken
    return sorted(slots)


def pack(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece with its ``sequence_id`` and its ``offset`` there.

    A null or empty text is one piece holding only the end id. Repeated rows are
    packed each time. Empty input gives an empty result.
    """
    spark = docs.sparkSession
    path = fresh_work_dir(spark, "pieces")
    encode_pieces(docs, tokenizer, limit, end_id).write.parquet(path)
    pieces = spark.read.parquet(path)

    counts = pieces.groupBy("part", "length").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    # At most ``limit`` rows, whatever the input.
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = np.array(plan_slots(histogram, limit) or [(0, 0, 0, 0)], dtype=np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_run = np.searchsorted(plan[:, 0], np.arange(limit + 2))
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            run = np.empty(len(length), dtype=np.int64)
            for n in np.unique(length):
                a, b = first_run[n], first_run[n + 1]
                mine = length == n
                run[mine] = a + np.searchsorted(plan[a:b, 1], rank[mine], side="right") - 1
            sequence = plan[run, 2] + rank - plan[run, 1]
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence), pa.array(plan[run, 3])],
                                  [*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = pieces.join(offsets, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("_before")).alias("_rank"))
    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), tokenizer_path())
