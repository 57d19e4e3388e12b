"""Byte-level BPE as a finite-state transducer.

Which token may follow another depends on these two alone: both are valid neighbours
when encoding their bytes together gives them back. So a nondeterministic transducer
can read a word byte by byte; its states are the last whole token and the place in a
trie of tokens that the bytes after it have reached. It is made deterministic as needed.
A state is then the set of places that a word may be at, each with the tokens on its
way there. Tokens on which all ways agree are emitted, which takes a bounded number of
bytes. States and transitions are kept.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.llm.chunk_tokens import ID_BYTES, ChunkIds, tokenizer_path
from registry_geo.session import read_table

#: How these vocabularies split a text into words before any merge.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_KEPT = 400_000  # transitions and pairs each; beyond it they are made anew
ROOT = 0  # of the trie


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTransducer:
    """Encodes and decodes with the merges that ``ranks`` implies."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._trie: dict[int, int] = {}  # node and byte to the next node
        self._ends: dict[int, int] = {}  # node to the token that ends there
        for token, rank in ranks.items():
            node = ROOT
            for byte in token:
                node = self._trie.setdefault(node << 8 | byte, len(self._trie) + 1)
            self._ends[node] = rank
        self._inner = {key >> 8 for key in self._trie}  # nodes from which a longer token can be reached
        self._edges: dict[int, tuple | None] = {}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._words = regex.compile(WORDS)
        self._known = ChunkIds(self._encode_chunks)
        self._forget()

    def _forget(self) -> None:
        start = ((b"", -1, ROOT),)
        self._states, self._numbers, self._moves = [start], {start: 0}, {}

    def _pieces_at_edges(self, token: int) -> tuple | None:
        """The pieces that start and that end a token while it is merged, each with the rank of the merge that takes it.

        None if merging the token's bytes doesn't give the token.
        """
        if token in self._edges:
            return self._edges[token]
        word, never = self.tokens[token], len(self.ranks)
        parts, first, last = [word[i:i + 1] for i in range(len(word))], [], []
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == never:
                break
            if at == 0:
                first.append((parts[0], rank))
            if at == len(parts) - 2:
                last.append((parts[-1], rank))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        found = ([*first, (word, never)], [*last, (word, never)]) if len(parts) == 1 else None
        self._edges[token] = found
        return found

    def _valid(self, before: int, token: int) -> bool:
        """Whether ``token`` may follow ``before``, or start a word where that is negative."""
        found = self._pairs.get((before, token))
        if found is None:
            if len(self._pairs) > MAX_KEPT:
                self._pairs.clear()
            after = self._pieces_at_edges(token)
            found = after is not None and (before < 0 or not self._merges_across(self._pieces_at_edges(before)[1], after[0]))
            self._pairs[before, token] = found
        return found

    def _merges_across(self, lefts: list[tuple[bytes, int]], rights: list[tuple[bytes, int]]) -> bool:
        """Whether two pieces on either side of a border are merged before other merges take them.

        The lowest rank comes first, and of equal ranks the leftmost.
        """
        rank_of = self.ranks.get
        for left, taken_left in lefts:
            for right, taken_right in rights:
                rank = rank_of(left + right)
                if rank is not None and rank < taken_left and rank <= taken_right:
                    return True
        return False

    def _move(self, state: int, byte: int) -> tuple[int, bytes]:
        """The state after ``byte``, and the ids emitted on the way."""
        places, whole = [], None
        step, end_of, inner = self._trie.get, self._ends.get, self._inner
        for way, before, node in self._states[state]:
            node = step(node << 8 | byte)
            if node is None:
                continue
            if whole is None:
                token = end_of(node)
                if token is not None and self._valid(before, token):
                    whole = way + token.to_bytes(ID_BYTES, "little"), token, ROOT
            if node in inner:
                places.append((way, before, node))
        if whole is None:
            raise ValueError("the vocabulary lacks a single byte")
        places.append(whole)
        agreed = 0
        if places[0][0]:
            ways = [way for way, _, _ in places]
            low, high = min(ways), max(ways)
            while agreed < len(low) and low[agreed:agreed + ID_BYTES] == high[agreed:agreed + ID_BYTES]:
                agreed += ID_BYTES
            if agreed:
                places = [(way[agreed:], before, node) for way, before, node in places]
        target = tuple(places)
        number = self._numbers.setdefault(target, len(self._states))
        if number == len(self._states):
            self._states.append(target)
        return number, whole[0][:agreed]

    def encode_word(self, word: bytes) -> bytes:
        """Ids of one word; a word that is a token itself is that token."""
        if word in self.ranks:
            return self.ranks[word].to_bytes(ID_BYTES, "little")
        if len(self._moves) > MAX_KEPT:
            self._forget()
        state, emitted, moves = 0, b"", self._moves
        for byte in word:
            key = state << 8 | byte
            move = moves.get(key)
            if move is None:
                move = moves[key] = self._move(state, byte)
            state, ids = move
            if ids:
                emitted += ids
        # The last place of a state is the end of a token; its way there is what remains.
        return emitted + self._states[state][-1][0]

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; null counts as empty."""
        return next(self.encode_column(pa.array([text], pa.large_string())))

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text in turn; a word that many texts share is encoded once."""
        return self._known.of_texts(texts)

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        words, encode = self._words.findall, self.encode_word
        return pa.array([b"".join([encode(w.encode()) for w in words(chunk)]) for chunk in chunks], pa.large_binary())

    def decode_stream(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        """Text for blocks of ids as they arrive; a character cut by a block's end waits for the next."""
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for block in blocks:
            yield decoder.decode(b"".join(map(self.tokens.__getitem__, block.tolist())))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=1)
def transducer(path: str) -> MergeTransducer:
    """The transducer of this worker process for a rank file."""
    return MergeTransducer(read_ranks(path))


def round_trip(docs: DataFrame, ranks_path: str, block_ids: int = 65_536) -> DataFrame:
    """Encode every text and decode its ids: ``doc_id``, ``n_tokens`` and the digests of ids and decoded bytes.

    A null or empty text has no tokens. Repeated rows come out each time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(ranks_path)
        # No garbage here refers to itself, and a search for such garbage would walk through all kept states.
        gc.disable()
        try:
            for batch in batches:
                yield described(machine, batch)
        finally:
            gc.enable()

    def described(machine: MergeTransducer, batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for ids in machine.encode_column(batch.column(1)):
            numbers = np.frombuffer(ids, "<u4")
            decoded = hashlib.sha256()
            for piece in machine.decode_stream(np.split(numbers, range(block_ids, len(numbers), block_ids))):
                decoded.update(piece.encode())
            rows.append((len(numbers), hashlib.sha256(ids).hexdigest(), decoded.hexdigest()))
        columns = list(zip(*rows)) or [[], [], []]
        return pa.record_batch(
            [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string())))],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document under the multilingual vocabulary."""
    return round_trip(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_multi_50k.tiktoken"))
