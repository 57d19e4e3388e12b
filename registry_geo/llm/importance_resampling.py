"""Draw documents so that the drawn ones are distributed like a target collection.

Words and pairs of adjacent words are hashed to buckets. How much more often the
target uses a bucket than the corpus does is the bucket's gain; a document's weight
is the mean gain of its features. Adding Gumbel noise to the weights and taking the
highest scores samples without replacement in proportion to the weights.

A bucket is a feature's CRC-32 modulo the number of buckets. Few words and pairs make
up most of a text, so the CRC states of the frequent words and the buckets of the
frequent pairs are computed once and broadcast; everything else is hashed where it
occurs, a pair by continuing the state of its first word. Either way gives the same
bucket, so what counts as frequent affects only speed.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_geo.session import fresh_work_dir, read_table

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 25
SEED = 7
MAX_FREQUENT = 60_000  # words and pairs in the broadcast vocabulary
COUNTED_WORDS = 1_000_000  # words counted together before rare ones are left out

#: Bytes as words see them: A to Z in lower case, other ASCII but letters and digits as a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-case words of a UTF-8 text: runs of letters, digits and anything beyond ASCII."""
    return (text or b"").translate(WORD_BYTES).split()


@dataclass
class Vocabulary:
    """CRC states of frequent words and buckets of frequent pairs of them."""

    numbers: dict[bytes, int]
    states: np.ndarray
    pairs: np.ndarray  # sorted; number of the first word times the count of words, plus the second's
    pair_buckets: np.ndarray

    @classmethod
    def of(cls, features: list[bytes], buckets: int) -> Vocabulary:
        words = sorted({w for f in features for w in f.split(b" ")})
        numbers = {w: i for i, w in enumerate(words)}
        keys = {}
        for feature in features:
            first, space, second = feature.partition(b" ")
            if space:
                keys[numbers[first] * len(words) + numbers[second]] = crc32(feature) % buckets
        pairs = sorted(keys)
        return cls(numbers, np.array([crc32(w) for w in words], np.int64),
                   np.array([*pairs, 2**62], np.int64), np.array([*(keys[p] for p in pairs), 0], np.int64))

    def buckets_of(self, words: list[bytes], buckets: int) -> np.ndarray:
        """The buckets of all words, then those of all pairs."""
        if not words:
            return np.empty(0, np.int64)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        states = np.zeros(len(words), np.int64)
        frequent = numbers >= 0
        states[frequent] = self.states[numbers[frequent]]
        rare = np.flatnonzero(~frequent)
        states[rare] = [crc32(words[i]) for i in rare.tolist()]

        keys = np.where(frequent[:-1] & frequent[1:], numbers[:-1] * len(self.states) + numbers[1:], -1)
        at = np.searchsorted(self.pairs, keys)
        pairs = self.pair_buckets[at]
        rare = np.flatnonzero(self.pairs[at] != keys)
        pairs[rare] = [crc32(b" " + words[i + 1], state) % buckets for i, state in zip(rare.tolist(), states[rare].tolist())]
        return np.concatenate([states % buckets, pairs])


def frequent_features(docs: DataFrame, limit: int = MAX_FREQUENT) -> list[bytes]:
    """The words and pairs found most often in all texts.

    Tasks count portions of text and report what makes up at least 1 in ``limit`` of a
    portion, so no more than ``limit`` features leave a portion.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                words = words_of(text.as_py())
                for a in range(0, len(words), COUNTED_WORDS):
                    part = words[a:a + COUNTED_WORDS + 1]
                    counts.update(part[:COUNTED_WORDS])
                    counts.update(map(b" ".join, zip(part, part[1:])))
                    if len(counts) > COUNTED_WORDS:
                        yield report(counts)
                        counts.clear()
        yield report(counts)

    def report(counts: Counter[bytes]) -> pa.RecordBatch:
        least = max(2, -(-counts.total() // limit))
        kept = {f: n for f, n in counts.items() if n >= least}
        return pa.record_batch([pa.array(kept.keys(), pa.binary()), pa.array(kept.values(), pa.int64())], ["feature", "n"])

    counted = docs.select("text").mapInArrow(run, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    return [bytes(r.feature) for r in counted.orderBy(F.desc("n"), "feature").limit(limit).collect()]


def hash_features(docs: DataFrame, vocabulary: Vocabulary, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id`` and the buckets of all features of its text, as unsigned 16-bit numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.buckets_of(words_of(t.as_py()), buckets).astype("<u2").tobytes()
                     for t in batch.column(1).cast(pa.binary())]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, buckets binary")


def bucket_totals(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the whole table fall in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                totals += np.bincount(np.frombuffer(row.as_buffer(), "<u2"), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    rows = hashed.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # one row per bucket at most
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier a bucket is in the target, smoothed by one feature a bucket."""
    size, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel variate that depends only on the id and the seed."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score(hashed: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight`` and ``score`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            found = [np.frombuffer(row.as_buffer(), "<u2") for row in batch.column(1)]
            weights = [int(gains[f].sum()) // len(f) if len(f) else 0 for f in found]
            scores = [w + noise(i, seed) for w, i in zip(weights, ids)]
            yield pa.record_batch([batch.column(0), pa.array(map(len, found), pa.int64()),
                                   pa.array(weights, pa.int64()), pa.array(scores, pa.int64())],
                                  ["doc_id", "n_features", "weight", "score"])

    return hashed.mapInArrow(run, "doc_id long, n_features long, weight long, score long")


def draw(scored: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Number the drawn documents (``rank``) from the highest score on; the others have none.

    Ranks come from the counts by score, so the only sorting is within one score.
    """
    enough = F.col("n_features") >= 2 * min_words - 1  # every word, and every word but the last with its next
    scored = scored.withColumn("_enough", enough)
    counts = scored.where("_enough").groupBy("score").agg(F.count("*").alias("_n"))
    quota = percent * (counts.agg(F.sum("_n")).first()[0] or 0) // 100
    # Scores are thousandths of logarithms: some ten thousand different ones, whatever the input.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("score", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_before"), F.lit(True).alias("_enough"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("score", "_enough").orderBy(F.asc_nulls_last("doc_id")))
    ranked = scored.join(F.broadcast(before), ["score", "_enough"], "left").withColumn("rank", rank)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= quota, F.col("rank")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn; equal scores go to the smaller id, a null id last. A text that is null or
    has no words has no features and weight 0. Rows that repeat an id are scored and
    drawn each by itself. An empty table gives an empty result; an empty target leaves
    only the corpus's own frequencies, so documents of rare words gain.
    ``buckets`` may be 65,536 at most.
    """
    spark = docs.sparkSession
    path = fresh_work_dir(spark, "resampling")
    vocabulary = Vocabulary.of(frequent_features(docs), buckets)
    hash_features(docs, vocabulary, buckets).write.parquet(f"{path}/features")
    hashed = spark.read.parquet(f"{path}/features")
    of_target = hash_features(target.select(F.lit(None).alias("doc_id"), "text"), vocabulary, buckets)
    gains = bucket_gains(bucket_totals(hashed, buckets), bucket_totals(of_target, buckets))
    score(hashed, gains, seed).write.parquet(f"{path}/scores")
    return draw(spark.read.parquet(f"{path}/scores"), percent, min_words)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
