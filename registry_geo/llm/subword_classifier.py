"""Document quality from supervised subword embeddings.

A document is the mean of the learned vectors of its features: words, pairs of
adjacent words, character n-grams of words, and its end. Features share a fixed
number of vectors by hashing. A softmax over the mean gives the classes. Vectors and
weights are trained together by stochastic gradient descent on a bounded sample of
labelled documents.

The mean comes before a linear step, so for scoring each vector is replaced by the
single number that it adds to the log odds. That table is small enough to send to every
task, and a word's own features are summed once per worker.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.session import read_table

HASH_BITS = 17
DIMENSIONS = 16
NGRAMS = (3, 4, 5)
EPOCHS = 5
LEARNING_RATE = 8.0
MAX_TRAINING_DOCS = 2_000
MAX_TRAINING_FEATURES = 20_000_000  # distinct features summed over documents: 160 MB
HELD_OUT_OF = 5
THRESHOLD = 0.3
MAX_KNOWN = 200_000
BLOCK_WORDS = 100_000

ODD = 0x9E3779B97F4A7C15  # spreads hashes over the high bits
END, DITTO = 0, 1  # the buckets of the end of a text, and of a word that repeats the one before


def to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(ODD) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def word_hashes(words: list[str]) -> np.ndarray:
    return np.array([crc32(w.encode("utf-8", "replace")) for w in words], np.uint64)


def pair_buckets(hashes: np.ndarray) -> np.ndarray:
    """Buckets of the pairs of neighbours in a sequence of word hashes; all pairs of equal words share one."""
    pairs = to_buckets(hashes[:-1] * np.uint64(1_000_003) + hashes[1:] + np.uint64(1))
    return np.where(hashes[:-1] == hashes[1:], DITTO, pairs)


def subwords(words: list[str], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all words together: which word a feature belongs to, and its bucket.

    A word's features are itself and the n-grams of its characters between ``<`` and ``>``.
    """
    codes = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    owners, buckets = [np.arange(len(words))], [to_buckets(hashes)]
    for n in NGRAMS:
        count = max(0, len(codes) - n + 1)
        rolling = np.full(count, n, np.uint64)
        for i in range(n):
            rolling = rolling * np.uint64(0x100000001B3) + codes[i:i + count]
        inside = owner[:count] == owner[n - 1:n - 1 + count]
        owners.append(owner[:count][inside])
        buckets.append(to_buckets(rolling[inside]))
    return np.concatenate(owners), np.concatenate(buckets)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets a text uses and the share of its features in each."""
    words = (text or "").split()
    totals = np.zeros(1 << HASH_BITS)
    totals[END] = 1
    counts = Counter(words)
    distinct = list(counts)
    for at in range(0, len(distinct), BLOCK_WORDS):
        part = distinct[at:at + BLOCK_WORDS]
        owner, bucket = subwords(part, word_hashes(part))
        times = np.fromiter(map(counts.get, part), np.float64, len(part))
        totals += np.bincount(bucket, times[owner], len(totals))
    for at in range(0, len(words), BLOCK_WORDS):
        totals += np.bincount(pair_buckets(word_hashes(words[at:at + BLOCK_WORDS + 1])), minlength=len(totals))
    used = np.flatnonzero(totals)
    return used.astype("<u4"), (totals[used] / totals.sum()).astype("<f4")


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 1) -> np.ndarray:
    """What each bucket adds to the log odds of class 1, learnt from (buckets, shares, class)."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << HASH_BITS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((2, DIMENSIONS), np.float32)
    steps, step = EPOCHS * len(samples), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(samples)).tolist():
            used, shares, label = samples[i]
            mean = shares @ vectors[used]
            odds = np.exp((logits := weights @ mean) - logits.max())
            error = -odds / odds.sum()
            error[label] += 1
            error *= LEARNING_RATE * (1 - step / steps)
            change = error @ weights
            weights += np.outer(error, mean)
            vectors[used] += np.outer(shares, change)
            step += 1
    return vectors @ (weights[1] - weights[0])


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> np.ndarray:
    """Train on the texts of ``docs`` that belong to ``max_docs`` of the ``labels`` (doc_id, label 0 or 1).

    The labels are picked by a hash of the id, so only the texts in use are read into
    features. Documents are taken until ``MAX_TRAINING_FEATURES`` is reached, so very long
    texts can't exhaust the memory either. Without any every document scores one half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column(0)]
            yield pa.record_batch([pa.array([used.tobytes() for used, _ in found], pa.binary()),
                                   pa.array([shares.tobytes() for _, shares in found], pa.binary()), batch.column(1)],
                                  ["used", "shares", "label"])

    picked = labels.where("doc_id is not null and label in (0, 1)").select(
        F.col("doc_id").alias("_id"), F.col("label").cast("int")).orderBy(F.xxhash64("_id"), "_id", "label").limit(max_docs)
    texts = docs.join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("text", "label")
    samples, size = [], 0
    for row in texts.mapInArrow(run, "used binary, shares binary, label int").repartition(16, "used").toLocalIterator():
        used = np.frombuffer(row.used, "<u4")
        size += len(used)
        if size > MAX_TRAINING_FEATURES:
            break
        samples.append((used, np.frombuffer(row.shares, "<f4"), row.label))
    return train(samples)


@dataclass
class Scorer:
    """Scores texts with a table of log odds, remembering the sums of words seen before."""

    log_odds: np.ndarray

    def __post_init__(self) -> None:
        self.known: dict[str, int] = {}
        self.hashes = np.zeros(MAX_KNOWN, np.uint64)
        self.sums = np.zeros(len(self.hashes))
        self.sizes = np.zeros(len(self.hashes), np.int64)

    def learn(self, words: list[str]) -> None:
        first = len(self.known)
        hashes = word_hashes(words)
        owner, bucket = subwords(words, hashes)
        here = slice(first, first + len(words))
        self.hashes[here] = hashes
        self.sums[here] = np.bincount(owner, self.log_odds[bucket], len(words))
        self.sizes[here] = np.bincount(owner, minlength=len(words))
        self.known.update(zip(words, range(first, first + len(words))))

    def score(self, text: str | None) -> float:
        """The probability of class 1."""
        total, size = float(self.log_odds[END]), 1
        words, last = (text or "").split(), np.empty(0, np.uint64)
        for at in range(0, len(words), BLOCK_WORDS):
            part = words[at:at + BLOCK_WORDS]
            if new := set(part).difference(self.known):
                if len(self.known) + len(new) > MAX_KNOWN:
                    self.known.clear()
                    new = set(part)
                self.learn(list(new))
            numbers = np.fromiter(map(self.known.__getitem__, part), np.int64, len(part))
            hashes = np.concatenate([last, self.hashes[numbers]])
            pairs = pair_buckets(hashes)
            total += self.sums[numbers].sum() + self.log_odds[pairs].sum()
            size += int(self.sizes[numbers].sum()) + len(pairs)
            last = hashes[-1:]
        return float(0.5 + 0.5 * np.tanh(0.5 * total / size))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by the id; a null id is."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % HELD_OUT_OF == 0


def classify(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (of quality 1) and ``predicted`` for every document.

    Labels are read only of documents that aren't held out. A null text counts as empty
    and is scored by its end alone. Rows that repeat an id come out each time. An empty
    table gives an empty result.
    """
    training = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs.select("doc_id", "text"), training, max_docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            scores = [scorer.score(t.as_py()) for t in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(scores, pa.float64())],
                                  ["doc_id", "held_out", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        run, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    return classify(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
