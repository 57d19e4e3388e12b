"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts with the counts of the byte that follows. A byte
that a context has not seen is reached by escaping to the next shorter one, where
the symbols already ruled out are left out of the count. Contexts are the ``ORDER``
bytes before a byte, whatever words they belong to, so the order of words counts.

Every context that occurs is kept, so the model grows with the corpus and no task
holds all of it. A context and its shorter ones end alike: contexts are dealt to buckets
by their last bytes, and each bucket scores the bytes after its own. Documents then look
their bytes up: frequent ones in a bounded table that every task has, others by sending
them to their buckets. Numbers travel between tasks as sorted, compressed arrays, which take
a fraction of the space of rows.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.session import fresh_work_dir, read_table

ORDER = 6  # with the next byte a context fits a long
SHORT = 2  # every task has the contexts up to this size, at most 256 ** (SHORT + 1) entries
COMMON_SHARE = 200_000  # a word is common if at least one token in so many is that word
COMMON_GRAM_SHARE = 8_000_000  # the same for a byte with its context
END = b"\n"  # stands for the end of a text; no word contains it
FLUSH_WORDS = 200_000  # words a task counts before it lets go of them
COUNTED_AT_ONCE, SCORED_AT_ONCE = 2_000_000, 500_000  # bytes of text
MERGED_AT_ONCE = 3_000_000  # distinct bytes with their contexts that a task sums up before it sends them
LOOKED_UP_AT_ONCE = 1_500_000  # rare ones, and documents, that a task gathers before it sends them
BUCKET_BYTES, MAX_BUCKETS = 8_000_000, 4_096  # text for each bucket of contexts
FOLDS, HELD_OUT = 7, 2

COUNTS = "bucket int, grams binary, n binary, trained binary"
MODEL = "bucket int, grams binary, n binary, scores binary, total long"
#: What a bucket receives, in this order: its scores, its words' counts, then what documents ask for, and documents themselves.
SCORES, WORDS, ASKED_GRAMS, ASKED_WORDS, DOCUMENTS = range(5)
DOCUMENT = [("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
            ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())]
DOCUMENT_SCHEMA = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double"
#: Documents whose questions travel together have the same asker, the ``row`` of the first of them.
MESSAGE = pa.schema([("asker", pa.int64()), ("bucket", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary()), ("values", pa.binary()), *DOCUMENT])
MESSAGE_SCHEMA = f"asker long, bucket int, kind int, keys binary, values binary, {DOCUMENT_SCHEMA}"


def pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers; all first bytes, then all second bytes and so on, since the high ones are mostly alike."""
    width = numbers.dtype.itemsize
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), width).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind: str = "<i8") -> np.ndarray:
    """The numbers of ``pack``."""
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).reshape(size)


def pack_ascending(numbers: np.ndarray) -> bytes:
    """``pack`` for ascending numbers, which keeps the gaps."""
    return pack(np.diff(numbers, prepend=0))


def unpack_ascending(data: bytes) -> np.ndarray:
    """The numbers of ``pack_ascending``."""
    return np.cumsum(unpack(data))


def deal(bucket: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that puts buckets together and else changes nothing, and each bucket with its start and stop there."""
    order = np.argsort(bucket.astype(np.uint16), kind="stable")
    numbers, start = np.unique(bucket[order], return_index=True)
    return order, list(zip(numbers.tolist(), start.tolist(), [*start[1:].tolist(), len(bucket)]))


def gram_buckets(grams: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each gram, by the last bytes of its context."""
    ending = grams >> 8 & (1 << 8 * (SHORT + 1)) - 1
    return (ending * 0x9E3779B1 >> 20) % buckets


def text_tokens(text: str | None) -> list[bytes]:
    """The words, with A to Z lower-cased, then the end."""
    return [*(text or "").encode().lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each token occurs in all of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        flush = lambda: pa.record_batch(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                counts.update(text_tokens(text.as_py()))
                if len(counts) > FLUSH_WORDS:
                    yield flush()
                    counts.clear()
        yield flush()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def portions(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The rows in portions of about ``most`` bytes of text; a longer text is one portion."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, stop - start)


def byte_grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte to code and the ``ORDER`` bytes before it as one number, and the first place of each text.

    Words are followed by a space. What is before a text counts as ends.
    """
    spelled = [b" ".join(words) for words in texts]
    sizes = np.array([len(s) for s in spelled], dtype=np.int64)
    buffer = np.frombuffer(b"".join([END * ORDER + s for s in spelled]), dtype=np.uint8).astype(np.int64)
    grams = buffer.copy()
    for back in range(1, ORDER + 1):
        grams[back:] |= buffer[:-back] << 8 * back
    first = np.cumsum(sizes) - sizes
    coded = np.ones(len(buffer), dtype=bool)
    coded[(first + ORDER * np.arange(len(texts)))[:, None] + np.arange(ORDER)] = False
    return grams[coded], first


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their counts, of which there may be several columns."""
    order = np.argsort(keys)
    keys = keys[order]
    start = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[start], np.add.reduceat(counts[order], start) if len(start) else counts[:0]


class GramCounts:
    """Sums counts of grams as they come; its size stays within about twice that of the distinct ones."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = self.distinct = 0

    def add(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((grams, counts))
        self.waiting += len(grams)
        if self.waiting > max(MERGED_AT_ONCE, self.distinct):
            self.merged()

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        if len(self.parts) > 1:
            self.parts = [summed(*map(np.concatenate, zip(*self.parts)))]
        self.waiting, self.distinct = 0, len(self.parts[0][0])
        return self.parts[0]


def packed_counts(bucket: int, grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row of ``COUNTS``; ``counts`` has a column for all documents and one for those trained on."""
    row = [bucket, pack_ascending(grams), pack(counts[:, 0]), pack(counts[:, 1])]
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds)], ["bucket", "grams", "n", "trained"])


def count_grams(docs: DataFrame, buckets: int) -> DataFrame:
    """How often each byte follows its context, in all of ``docs`` and in those not held out: one row for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(counts: GramCounts) -> Iterator[pa.RecordBatch]:
            grams, n = counts.merged()
            order, dealt = deal(gram_buckets(grams, buckets))
            for bucket, start, stop in dealt:
                yield packed_counts(bucket, grams[order[start:stop]], n[order[start:stop]])

        counts = GramCounts()
        for batch in portions(batches, COUNTED_AT_ONCE):
            rows = list(zip(batch.column("text"), batch.column("held_out").to_pylist()))
            for held_out in (False, True):
                texts = [text_tokens(text.as_py()) for text, held in rows if held == held_out]
                if texts:
                    found, n = np.unique(byte_grams(texts)[0], return_counts=True)
                    counts.add(found, np.stack([n, n * (not held_out)], axis=1))
            if counts.distinct > MERGED_AT_ONCE // 2:
                yield from sent(counts)
                counts = GramCounts()
        if counts.parts:
            yield from sent(counts)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, GramCounts()
        for batch in batches:
            for bucket, grams, n, trained in zip(*batch.columns):
                if bucket.as_py() != current and counts.parts:
                    yield packed_counts(current, *counts.merged())
                    counts = GramCounts()
                current = bucket.as_py()
                counts.add(unpack_ascending(grams.as_py()), np.stack([unpack(n.as_py()), unpack(trained.as_py())], axis=1))
        if counts.parts:
            yield packed_counts(current, *counts.merged())

    counted = docs.select("text", "held_out").mapInArrow(count, COUNTS)
    return counted.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(gather, COUNTS)


class ContextTrie:
    """Contexts of all sizes with what each symbol and each escape costs."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels`` has for each context size the edges (context, then next byte) in ascending order, and their counts."""
        self.edges, self.counts, self.nodes = [], [], []
        self.own, self.left = [], []  # by node: (log of the total, log of an escape), here and where it escapes to
        seen_before, total_before = np.zeros(1), np.zeros(1)
        for size, (edge, count) in enumerate(levels):
            count = count.astype(float)
            nodes, start = np.unique(edge >> 8, return_index=True)
            total = np.add.reduceat(count, start) if len(start) else np.zeros(0)
            seen = np.diff(np.append(start, len(edge))).astype(float)
            if size and len(edge):
                parent = np.searchsorted(self.edges[-1], edge & (1 << 8 * size) - 1)
                up = np.searchsorted(self.nodes[-1], nodes & (1 << 8 * (size - 1)) - 1)
                new = seen_before[up] - seen
                rest = total_before[up] - np.add.reduceat(self.counts[-1][parent], start)
                self.left.append(self._logs(rest, new))
            else:
                # Below the shortest context every byte not seen there is equally likely.
                self.left.append((np.log10(np.maximum(256 - seen, 1)), np.zeros(len(nodes))))
            self.edges.append(edge)
            self.counts.append(count)
            self.nodes.append(nodes)
            self.own.append(self._logs(total, seen))
            seen_before, total_before = seen, total

    @staticmethod
    def _logs(total: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """An escape counts as often as there are symbols that have been seen; it is certain where none is left."""
        whole = np.maximum(total + seen, 1)
        return np.log10(whole), np.where(seen > 0, np.log10(np.maximum(seen, 1) / whole), 0.0)

    def scores(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte after the others."""
        symbols, contexts = grams & 0xFF, grams >> 8
        score = np.zeros(len(grams))
        open_, above = np.arange(len(grams)), np.full(len(grams), -1)  # above: the longer context just escaped from
        for size in range(ORDER, -1, -1):
            if not len(self.nodes[size]):
                continue
            context = contexts[open_] & (1 << 8 * size) - 1
            node = np.minimum(np.searchsorted(self.nodes[size], context), len(self.nodes[size]) - 1)
            known = self.nodes[size][node] == context
            edge = context << 8 | symbols[open_]
            at = np.minimum(np.searchsorted(self.edges[size], edge), len(self.edges[size]) - 1)
            hit = known & (self.edges[size][at] == edge)
            longer = above[open_]
            total, escape = (x[node] for x in self.own[size])
            if size < ORDER and len(self.nodes[size + 1]):
                after = longer >= 0
                total = np.where(after, self.left[size + 1][0][longer], total)
                escape = np.where(after, self.left[size + 1][1][longer], escape)
            score[open_] += np.where(hit, np.log10(self.counts[size][at]) - total, np.where(known, escape, 0.0))
            above[open_] = np.where(known, node, -1)
            open_ = open_[~hit]
        score[open_] -= self.left[0][0][0] if len(self.nodes[0]) else np.log10(256)
        return score


def levels_below(grams: np.ndarray, counts: np.ndarray, sizes: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """Edges and counts for each context size of ``sizes``, from those of a longer context."""
    levels = []
    for size in reversed(sizes):
        grams, counts = summed(grams & (1 << 8 * (size + 1)) - 1, counts)
        levels.append((grams, counts))
    return levels[::-1]


def score_grams(counts: DataFrame) -> DataFrame:
    """``bucket``, ``grams``, ``scores`` and ``total`` for the result of ``count_grams``.

    A score is what a model of the trained grams gives the gram; ``total`` is how many grams a bucket stands for.
    """

    def short_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, trained in zip(*batch.columns):
                n = unpack(trained.as_py())
                edges, n = summed(unpack_ascending(grams.as_py())[n > 0] & (1 << 8 * (SHORT + 1)) - 1, n[n > 0])
                yield pa.record_batch([pa.array(edges), pa.array(n)], ["edge", "n"])

    edges, n = counts.select("grams", "trained").mapInArrow(short_edges, "edge long, n long").groupBy("edge").agg(
        F.sum("n")).toArrow().columns
    short = counts.sparkSession.sparkContext.broadcast(levels_below(edges.to_numpy(), n.to_numpy(), range(SHORT + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, grams, n, trained in zip(*batch.columns):
                gram, count = unpack_ascending(grams.as_py()), unpack(trained.as_py())
                known = count > 0
                trie = ContextTrie(short.value + levels_below(gram[known], count[known], range(SHORT + 1, ORDER + 1)))
                row = [bucket.as_py(), grams.as_py(), n.as_py(), pack(trie.scores(gram).astype("<f4")), int(unpack(n.as_py()).sum())]
                kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
                yield pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds)], ["bucket", "grams", "n", "scores", "total"])

    return counts.mapInArrow(run, MODEL)


def common_grams(model: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The frequent grams, ``COMMON_GRAM_SHARE`` at most, in ascending order, and their scores."""
    coded = model.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, n, scores in zip(*batch.columns):
                often = unpack(n.as_py()) * COMMON_GRAM_SHARE >= coded
                yield pa.record_batch([pa.array(unpack_ascending(grams.as_py())[often]), pa.array(unpack(scores.as_py(), "<f4")[often])],
                                      ["gram", "score"])

    found = model.select("grams", "n", "scores").mapInArrow(run, "gram long, score float").toArrow().sort_by("gram")
    return found.column("gram").to_numpy(), found.column("score").to_numpy()


def ask(docs: DataFrame, often: dict[bytes, int], common: tuple[np.ndarray, np.ndarray], buckets: int) -> DataFrame:
    """Each document with what its common words and grams give, and messages that ask the buckets for the rare ones."""
    shared = docs.sparkSession.sparkContext.broadcast((often, *common))

    def messages(asker: int, kind: int, dealt: Iterable[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"asker": asker, "bucket": b, "kind": kind, "keys": k, "values": v} for b, k, v in dealt], MESSAGE)

    def about_grams(asker: int, waiting: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        grams, rows = map(np.concatenate, zip(*waiting))
        by_gram = np.argsort(grams)
        order, dealt = deal(gram_buckets(grams[by_gram], buckets))
        order = by_gram[order]
        return messages(asker, ASKED_GRAMS, ((b, pack_ascending(grams[order[i:j]]), pack(rows[order[i:j]])) for b, i, j in dealt))

    def about_words(asker: int, words: list[bytes], rows: np.ndarray) -> pa.RecordBatch:
        order, dealt = deal(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets)
        words = [words[i] for i in order.tolist()]
        return messages(asker, ASKED_WORDS, ((b, pack(np.frombuffer(b" ".join(words[i:j]), np.uint8)), pack_ascending(rows[order[i:j]]))
                                             for b, i, j in dealt))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, known, known_scores = shared.value
        row = asker = TaskContext.get().partitionId() << 40
        grams, words, word_rows, waiting = [], [], [], 0
        for batch in portions(batches, SCORED_AT_ONCE):
            texts = [text_tokens(t.as_py()) for t in batch.column("text")]
            rows = np.arange(row, row + len(texts))
            row += len(texts)
            coded, first = byte_grams(texts)
            found, which = np.unique(coded, return_inverse=True)
            hit, scores = np.zeros(len(found), dtype=bool), np.zeros(len(found))
            if len(known):
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                hit = known[at] == found
                scores = np.where(hit, known_scores[at], 0.0)
            missed = np.flatnonzero(~hit[which])
            grams.append((coded[missed], (rows - asker)[np.searchsorted(first, missed, side="right") - 1]))
            counts = [[often[w] for w in text if w in often] for text in texts]
            rare = [[w for w in text if w not in often] for text in texts]
            for text in rare:
                words.extend(text)
            word_rows.append(np.repeat(rows - asker, [len(text) for text in rare]))
            columns = {
                "asker": np.full(len(rows), asker), "bucket": rows % buckets, "kind": np.full(len(rows), DOCUMENTS), "keys": [None] * len(rows), "values": [None] * len(rows),
                "row": rows, "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "n_tokens": [len(text) for text in texts], "n_known": [len(c) for c in counts],
                "base": [float(np.log10(np.array(c, dtype=float) + 1).sum()) for c in counts],
                "score": np.add.reduceat(scores[which], first)}
            yield pa.RecordBatch.from_pydict(columns, MESSAGE)
            waiting += len(missed) + len(texts)
            if waiting >= LOOKED_UP_AT_ONCE:
                yield about_grams(asker, grams)
                yield about_words(asker, words, np.concatenate(word_rows))
                asker, grams, words, word_rows, waiting = row, [], [], [], 0
        if grams:
            yield about_grams(asker, grams)
            yield about_words(asker, words, np.concatenate(word_rows))

    return docs.select("doc_id", "text", "held_out").mapInArrow(run, MESSAGE_SCHEMA)


def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer the messages of each bucket, which come in the order of their kinds; documents pass through.

    An answer has the documents' places after the asker, with a sum of scores for each, or each known word's count.
    """
    current, counts, grams, scores = None, {}, None, None
    for batch in batches:
        bucket, kind = (batch.column(c).to_numpy() for c in ("bucket", "kind"))
        cuts = np.flatnonzero(np.diff(bucket) | np.diff(kind)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(bucket)]):
            part = batch.slice(start, stop - start)
            if bucket[start] != current:
                current, counts = bucket[start], {}
            if kind[start] == DOCUMENTS:
                yield part
                continue
            keys, values = (part.column(c).to_pylist() for c in ("keys", "values"))
            if kind[start] == WORDS:
                counts.update(zip(keys, part.column("n_known").to_pylist()))
            elif kind[start] == SCORES:
                grams, scores = unpack_ascending(keys[0]), unpack(values[0], "<f4").astype(float)
            else:
                answers = []
                for asker, key, value in zip(part.column("asker").to_pylist(), keys, values):
                    if kind[start] == ASKED_GRAMS:
                        sums = np.bincount(unpack(value), scores[np.searchsorted(grams, unpack_ascending(key))])
                        places = np.flatnonzero(sums)  # no score is zero unless it is certain
                        found = sums[places].astype("<f4")
                    else:
                        words = unpack(key, "u1").tobytes().split(b" ")
                        n = np.fromiter((counts.get(w, 0) for w in words), np.int64, len(words))
                        places, found = unpack_ascending(value)[n > 0], n[n > 0]
                    answers.append({"asker": asker, "kind": int(kind[start]), "keys": pack_ascending(places), "values": pack(found)})
                yield pa.RecordBatch.from_pylist(answers, MESSAGE)


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each asker's documents with the answers added; an asker's messages follow each other."""

    def whole(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        docs = table.filter(pc.equal(table["kind"], DOCUMENTS)).select(["asker", *[name for name, _ in DOCUMENT]])
        place = docs["row"].to_numpy() - docs["asker"].to_numpy()
        known, base, score = (docs[c].to_numpy().copy() for c in ("n_known", "base", "score"))
        for kind, form in ((ASKED_GRAMS, "<f4"), (ASKED_WORDS, "<i8")):
            answers = table.filter(pc.equal(table["kind"], kind))
            for keys, values in zip(answers["keys"].to_pylist(), answers["values"].to_pylist()):
                at, found = unpack_ascending(keys), unpack(values, form)
                if kind == ASKED_GRAMS:
                    score += np.bincount(at, found, len(place))[place]
                else:
                    known += np.bincount(at, minlength=len(place))[place]
                    base += np.bincount(at, np.log10(found + 1.0), len(place))[place]
        columns = [docs[c].combine_chunks() for c in ("row", "doc_id", "held_out", "n_tokens")]
        return pa.record_batch([*columns, pa.array(known), pa.array(base), pa.array(score)], pa.schema(DOCUMENT))

    current, parts = None, []
    for batch in batches:
        asker = batch.column("asker").to_numpy()
        cuts = np.flatnonzero(np.diff(asker)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(asker)]):
            if asker[start] != current and parts:
                yield whole(parts)
                parts = []
            current = asker[start]
            parts.append(batch.slice(start, stop - start))
    if parts:
        yield whole(parts)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all of ``docs`` with a model of those where ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (a word-frequency model with one added to each count) and
    ``score`` (this model). Null and empty texts consist of the end alone. With
    nothing to learn from, every byte is equally likely.
    """
    spark = docs.sparkSession
    path = fresh_work_dir(spark, "word-scores")
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = min(1 + size // BUCKET_BYTES, MAX_BUCKETS)
    count_words(docs.where("not held_out")).write.parquet(f"{path}/words")
    vocabulary = spark.read.parquet(f"{path}/words")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = F.col("n") * COMMON_SHARE >= total
    often = {bytes(r.word): r.n for r in vocabulary.where(common).collect()}  # at most COMMON_SHARE words
    count_grams(docs, buckets).write.parquet(f"{path}/counts")
    score_grams(spark.read.parquet(f"{path}/counts")).write.parquet(f"{path}/model")
    model = spark.read.parquet(f"{path}/model")
    known = model.select("bucket", F.lit(SCORES).alias("kind"), F.col("grams").alias("keys"), F.col("scores").alias("values"))
    words = vocabulary.where(~common).select((F.crc32("word") % buckets).cast("int").alias("bucket"), F.lit(WORDS).alias("kind"),
                                             F.col("word").alias("keys"), F.col("n").alias("n_known"))
    messages = ask(docs, often, common_grams(model), buckets).unionByName(known, True).unionByName(words, True)
    answers = messages.repartition("bucket").sortWithinPartitions("bucket", "kind").mapInArrow(answer, MESSAGE_SCHEMA)
    scored = answers.repartition("asker").sortWithinPartitions("asker").mapInArrow(add_up, DOCUMENT_SCHEMA)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document; one in seven, chosen by the id's CRC-32, is held out of training."""
    return score_documents(read_table(spark, tables_dir, "documents"),
                           F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT)
