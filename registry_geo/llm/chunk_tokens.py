"""Token ids of whole texts from a ``tokenizers`` file.

Byte-level tokenizers never join text across the start of a run of white space, nor
letters with a sign after them, so texts may be encoded in chunks that are cut there.
Many texts are cut at once, as a column, and each distinct chunk is looked up once. A
bounded cache keeps the ids of chunks. Of the new ones most are a plain word, whose
pieces are known without the tokenizer's own splitter.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Unicode white space, as the split pattern of byte-level tokenizers reads it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACES = frozenset(c for c in map(chr, range(0x3001)) if re.match(f"[{SPACE}]", c))
#: Latin letters, perhaps after a space, and signs: each run of letters and each run of signs is one piece.
LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
SIGNS = r"!-&(-/:-@\[-`{-~"  # no apostrophe, which can belong to letters after it
PLAIN = re.compile(f"(?: ?[{LETTERS}]|[{SIGNS}])[{LETTERS}{SIGNS}]*")
PIECES = re.compile(f" ?[{LETTERS}]+|[{SIGNS}]+")
MAX_CACHED = 5_000_000  # bytes of chunks
LEARNT_AT_ONCE = 20_000  # chunks; while it encodes, a tokenizer holds some hundred bytes for each token
COLUMN_BYTES = 4_000_000  # of text that is cut at once; a longer text is cut alone
ID_BYTES = 4

# A text is cut between two characters if ``AFTER`` the first and ``BEFORE`` the second share a bit.
AT_SPACE, AT_SIGN = 1, 2
UNSURE = 4  # the first character is not ASCII: ``AFTER_PAIR`` of its last two bytes replaces ``AFTER``


def cut_tables() -> tuple[bytes, bytes, np.ndarray]:
    """``AFTER`` and ``BEFORE`` by byte, ``AFTER_PAIR`` by two bytes."""
    letter, sign = re.compile(f"[{LETTERS}]"), re.compile(f"(?![()])[{SIGNS}]")  # words in brackets stay whole
    after, before = bytearray([UNSURE] * 0x100), bytearray(0x100)
    for code, c in enumerate(map(chr, range(0x80))):
        after[code] = 0 if c in SPACES else AT_SPACE | AT_SIGN if letter.match(c) else AT_SPACE
        before[code] = AT_SPACE | UNSURE if c in SPACES else AT_SIGN | UNSURE if sign.match(c) else 0
    after_pair = np.full(0x10000, AT_SPACE, np.uint8)
    after_pair[[int.from_bytes(c.encode()) for c in map(chr, range(0x80, 0x250)) if letter.match(c)]] |= AT_SIGN
    # Some other characters end in the same bytes as white space. Not cutting after them is right too.
    after_pair[[int.from_bytes(c.encode()[-2:]) for c in SPACES if not c.isascii()]] = 0
    return bytes(after), bytes(before), after_pair


AFTER, BEFORE, AFTER_PAIR = cut_tables()


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Where each of the large strings ``texts`` begins in their data, and where the last one ends."""
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]


def cut_chunks(texts: pa.Array, at_signs: bool = True) -> tuple[pa.Array, np.ndarray]:
    """The chunks of all ``texts`` (large strings, no nulls) as one column, and for each text the number of chunks up to its end.

    Without ``at_signs`` they are cut only where white space starts.
    """
    offsets = text_offsets(texts)
    data = (texts.buffers()[2] or pa.py_buffer(b""))[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    raw, codes = data.to_pybytes(), np.frombuffer(data, np.uint8)
    before = np.frombuffer(raw.translate(BEFORE), np.uint8)
    cuts = np.zeros(len(raw) + 1, np.uint8)
    cuts[1:-1] = np.frombuffer(raw.translate(AFTER), np.uint8)[:-1] & before[1:]
    unsure = np.flatnonzero(cuts == UNSURE)
    cuts[unsure] = AFTER_PAIR[codes[unsure - 2].astype(np.int64) << 8 | codes[unsure - 1]] & before[unsure]
    cuts[offsets] = AT_SPACE
    places = np.flatnonzero(cuts != 0 if at_signs else cuts == AT_SPACE)
    chunks = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [None, pa.py_buffer(places), data])
    return chunks, np.searchsorted(places, offsets[1:])


def column_of(packed: bytes, ends: np.ndarray) -> pa.Array:
    """The parts of ``packed`` up to each of ``ends``, as a column."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])


class ChunkIds:
    """The ids of chunks, of which ``learn`` encodes the new ones.

    Chunks seen before are kept as two columns: as Python objects they would take several times the memory.
    """

    def __init__(self, learn: Callable[[list[str]], pa.Array]):
        self._learn = learn
        self._chunks, self._ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def of_texts(self, texts: pa.Array, at_signs: bool = True) -> Iterator[bytes]:
        """The ids of each text in turn; null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets, start = text_offsets(texts), 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + COLUMN_BYTES, side="right")) - 1)
            chunks, ends = cut_chunks(texts.slice(start, stop - start), at_signs)
            ids, start = self._look_up(chunks), stop
            places, packed, begin = np.frombuffer(ids.buffers()[1], np.int64)[ends].tolist(), ids.buffers()[2], 0
            del chunks, ids
            for end in places:
                yield packed[begin:end].to_pybytes() if end > begin else b""
                begin = end

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        chunks = chunks.dictionary_encode()
        distinct, indices = chunks.dictionary, chunks.indices.to_numpy()
        found = pc.index_in(distinct, self._chunks)
        at = found.fill_null(-1).to_numpy().copy()
        if found.null_count:
            new = distinct.filter(found.is_null())
            at[at < 0] = np.arange(len(self._chunks), len(self._chunks) + len(new))
            parts = range(0, len(new), LEARNT_AT_ONCE)
            self._ids = pa.concat_arrays([self._ids, *(self._learn(new[i:i + LEARNT_AT_ONCE].to_pylist()) for i in parts)])
            self._chunks = pa.concat_arrays([self._chunks, new])
        ids = self._ids.take(pa.array(at[indices]))
        if text_offsets(self._chunks)[-1] > MAX_CACHED:
            self._chunks, self._ids = distinct, self._ids.take(pa.array(at))
        return ids


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> str:
    """The character that stands for each byte in byte-level tokens; a line feed stays, to part pieces."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in shown else next(others)) for b in range(0x100)).replace("\u010a", "\n")


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # such a string in a text is ordinary text
        self._known = ChunkIds(lambda chunks: self._learn(chunks))
        # The same model without the splitter, for pieces that come parted by line feeds.
        self._pieces = None
        splitter = self._tokenizer.pre_tokenizer
        if isinstance(splitter, ByteLevel) and splitter.use_regex and not splitter.add_prefix_space and self._tokenizer.normalizer is None:
            self._pieces = Tokenizer(self._tokenizer.model)
            self._pieces.pre_tokenizer = CharDelimiterSplit("\n")
        self._characters = byte_characters()
        # A byte-level token has one character for each byte that it stands for.
        vocabulary = self._tokenizer.get_vocab()
        self._sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self._sizes[number] = len(token)

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; null counts as empty."""
        return next(self.encode_column(pa.array([text], pa.large_string())))

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text in turn; null counts as empty."""
        return self._known.of_texts(texts, at_signs=self._pieces is not None)

    def _learn(self, chunks: list[str]) -> pa.Array:
        """Encode new chunks: plain words together, others that are white space and a word too, the rest one by one."""
        plain, joined, alone = [], [], []
        for at, chunk in enumerate(chunks):
            if self._pieces and PLAIN.fullmatch(chunk):
                plain.append(at)
            else:
                (joined if chunk[0] in SPACES and chunk[-1] not in SPACES else alone).append(at)
        found = []
        if plain:
            words = [chunks[at] for at in plain]
            parted = "\n".join(PIECES.findall("\n".join(words))).encode()
            text = codecs.charmap_decode(parted, "strict", self._characters)[0]
            found.append(self._parted(words, self._pieces.encode_batch_fast([text], add_special_tokens=False)[0].ids))
        if joined:
            words = [chunks[at] for at in joined]
            found.append(self._parted(words, self._encode(["".join(words)])[0].ids))
        ids = [np.array(one.ids, "<u4").tobytes() for one in self._encode([chunks[at] for at in alone])]
        found.append(pa.array(ids, pa.large_binary()))
        return pa.concat_arrays(found).take(pa.array(np.argsort([*plain, *joined, *alone])))

    def _parted(self, chunks: list[str], found: list[int]) -> pa.Array:
        """The ids of each of the joined ``chunks``, told by the tokens' lengths."""
        ids = np.array(found, dtype="<u4")
        sizes = pc.binary_length(pa.array(chunks, pa.large_string())).to_numpy()
        return column_of(ids.tobytes(), (np.searchsorted(self._sizes[ids].cumsum(), sizes.cumsum()) + 1) * ID_BYTES)

    def _encode(self, texts: list[str]) -> list:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The encoder of this worker process for ``path``."""
    return ChunkEncoder(path)
