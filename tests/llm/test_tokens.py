"""Token shards, packing, byte BPE and byte contexts."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from odd_texts import TEXTS, documents, empty
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from registry_geo.llm import byte_bpe, byte_ppm, chunk_tokens, packing, token_shards
from registry_geo.llm.chunk_tokens import ChunkEncoder, tokenizer_path


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_shards_hold_every_id(spark, tmp_path, plain_ids):
    path = str(tmp_path / "shards")
    token_shards.write_shards(documents(spark), path, tokenizer_path())
    rows = token_shards.read_shards(spark, path).orderBy("doc_id").collect()
    ids = [[*i, token_shards.END_ID] for i in plain_ids]
    starts = accumulate(map(len, ids), initial=0)
    assert [tuple(r) for r in rows] == [(d, s, len(i), crc(i)) for d, (s, i) in enumerate(zip(starts, ids))]


def test_any_range_of_a_compressed_block_decodes():
    rng = np.random.default_rng(1)
    for ids in (rng.zipf(1.3, 20_000) % 50_000, np.full(5_001, 7), np.array([3]), np.array([], dtype=int)):
        rules, symbols = token_shards.compress(ids)
        lengths = token_shards.expansion_lengths(rules)
        assert (token_shards.decode(rules, lengths, symbols) == ids).all()
        for a, b in np.sort(rng.integers(0, len(ids) + 1, (20, 2)), axis=1):
            assert (token_shards.decode(rules, lengths, symbols, a, b) == ids[a:b]).all()
        assert len(ids) < 5_000 or len(symbols) < 0.8 * len(ids)


def test_plain_words_skip_the_splitter_and_keep_their_ids(monkeypatch):
    tokenizer, encoder, rng = Tokenizer.from_file(tokenizer_path()), ChunkEncoder(tokenizer_path()), random.Random(5)
    tokenizer.encode_special_tokens = True
    split, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: split.extend(texts) or encode(texts))
    plain = " then, the íslàndš... (no) ÀÉ!? cat"
    # Made up for the test: random characters on both sides of every border between pieces.
    for text in [plain, *("".join(rng.choices("aest thrÉíà\xad×ßʰ你01.,'’_<|>\n\t\x1c 🙂", k=rng.randint(0, 40))) for _ in range(5_000))]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        if text == plain:
            assert "".join(split) == " (no)"


def test_a_column_keeps_every_id_and_encodes_a_word_once(monkeypatch):
    tokenizer, encoder, rng = Tokenizer.from_file(tokenizer_path()), ChunkEncoder(tokenizer_path()), random.Random(6)
    tokenizer.encode_special_tokens = True
    learnt, learn = [], encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda chunks: learnt.extend(chunks) or learn(chunks))
    list(encoder.encode_column(pa.array([" then, été then.", None, " then!? été%%% then"])))
    assert sorted(learnt) == sorted([" then", " été", ",", ".", "!?", "%%%"])
    # Made up for the test: random characters, among them every kind of white space and others that end in the same bytes.
    signs = "".join(chunk_tokens.SPACES) + "   aetéšɏ×ʰ、你’'.,%()1\x1c\u0301🙂"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(20_000)] + [None, ""]
    ids = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for size, cached in ((8_000_000, 500_000), (1_000, 100)):
        monkeypatch.setattr(chunk_tokens, "COLUMN_BYTES", size)
        monkeypatch.setattr(chunk_tokens, "MAX_CACHED", cached)
        assert list(encoder.encode_column(pa.array(texts))) == ids
        assert list(encoder.encode_column(pa.array(texts)[7:99])) == ids[7:99]
    assert not list(encoder.encode_column(pa.array([], pa.string())))


def test_many_new_words_are_encoded_in_bounded_parts(monkeypatch):
    tokenizer, encoder = Tokenizer.from_file(tokenizer_path()), ChunkEncoder(tokenizer_path())
    sizes, learn = [], encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda chunks: sizes.append(len(chunks)) or learn(chunks))
    # Made up for the test: 50,000 different words in one text.
    text = "".join(" " + "".join(chr(97 + n // 26 ** i % 26) for i in range(4)) for n in range(50_000))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(sizes) == 50_000 and max(sizes) <= 20_000


def test_a_tokenizer_that_puts_a_space_before_texts_keeps_its_ids(tmp_path):
    tokenizer, path = Tokenizer.from_file(tokenizer_path()), str(tmp_path / "spaced.json")
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    texts = ["then, (été). cat's", ", then", " then", "", "...\n\nthen!"]
    ids = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(ChunkEncoder(path).encode_column(pa.array(texts))) == ids


def test_packed_pieces_fill_sequences_without_gaps(spark, plain_ids):
    rows = packing.pack(documents(spark), tokenizer_path()).collect()
    ids = [[*i, packing.END_ID] for i in plain_ids]
    for r in rows:
        assert r.ids_crc32 == crc(ids[r.doc_id][r.start:r.start + r.length])
        assert r.length == packing.SEQUENCE_TOKENS or r.piece == 0
    assert sum(r.length for r in rows) == sum(map(len, ids))
    used = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= packing.SEQUENCE_TOKENS
    assert packing.pack(empty(spark), tokenizer_path()).count() == 0


def test_plan_is_as_good_as_best_fit_on_single_pieces():
    rng = random.Random(2)
    histogram = Counter(rng.randint(1, 100) for _ in range(3_000))
    used, placed = Counter(), Counter()
    plan = packing.plan_slots(histogram, 100)
    for (length, rank, first, offset), following in zip(plan, [*plan[1:], (None, 0, 0, 0)]):
        count = (following[1] if following[0] == length else histogram[length]) - rank
        placed[length] += count
        for s in range(first, first + count):
            used[s] += length
    rooms = []
    for length in sorted(histogram.elements(), reverse=True):
        fits = [r for r in rooms if r >= length]
        rooms.remove(room := min(fits)) if fits else (room := 100)
        rooms.append(room - length)
    assert placed == histogram and max(used.values()) <= 100 and len(used) <= len(rooms) * 1.01


def test_transducer_agrees_with_the_reference_encoder(spark):
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.WORDS, mergeable_ranks=ranks, special_tokens={})
    machine, rng = byte_bpe.MergeTransducer(ranks), random.Random(4)
    texts = ["".join(rng.choices("aeinst thrEéèß你好01.,'\n🙂", k=rng.randint(0, 40))) for _ in range(3_000)]
    for text in [*texts, *TEXTS]:
        ids = np.frombuffer(machine.encode(text), "<u4")
        assert ids.tolist() == plain.encode_ordinary(text or "")
        assert "".join(machine.decode_stream(np.split(ids, range(1, len(ids))))) == (text or "")
    assert byte_bpe.round_trip(empty(spark), path).count() == 0
    sha = lambda data: hashlib.sha256(data).hexdigest()
    rows = {tuple(r) for r in byte_bpe.round_trip(documents(spark), path, block_ids=3).collect()}
    ids = [np.array(plain.encode_ordinary(t or ""), "<u4") for t in TEXTS]
    assert rows == {(d, len(i), sha(i.tobytes()), sha((t or "").encode())) for d, (i, t) in enumerate(zip(ids, TEXTS))}


def test_byte_bpe_encodes_a_word_once_whatever_sign_follows(monkeypatch):
    machine = byte_bpe.MergeTransducer(byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken")))
    encoded, encode = [], machine.encode_word
    monkeypatch.setattr(machine, "encode_word", lambda word: encoded.append(word) or encode(word))
    for text in (" then, then.", " then! then"):
        assert b"".join(map(machine.tokens.__getitem__, np.frombuffer(machine.encode(text), "<u4").tolist())) == text.encode()
    assert sorted(encoded) == sorted([b" then", b",", b".", b"!"])


def test_next_bytes_of_any_context_add_up_to_one(spark):
    texts = [[b"the", b"\n"]] * 50 + [[b"the", b"then", b"cat", b"\n"]] * 3 + [[b"\n"]]
    seen = Counter(byte_ppm.byte_grams(texts)[0].tolist())
    contexts = (b"\n" * 6, b"\n\n\nthe", b" the t", b"then c", b"zzz ca", b"zzzz t", b"others")
    grams = [int.from_bytes(c, "big") << 8 | s for c in contexts for s in range(256)]
    asked = np.array(sorted({*grams, *seen}))
    trained = np.array([seen[g] for g in asked.tolist()])
    row = (0, byte_ppm.pack_ascending(asked), byte_ppm.pack(np.ones_like(asked)), byte_ppm.pack(trained))
    model = byte_ppm.score_grams(spark.createDataFrame([row], byte_ppm.COUNTS)).first()
    scores = dict(zip(asked.tolist(), byte_ppm.unpack(bytes(model.scores), "<f4").astype(float)))
    for i in range(len(contexts)):
        assert sum(10 ** scores[g] for g in grams[256 * i:256 * (i + 1)]) == pytest.approx(1)


def test_scores_depend_on_the_order_of_words(spark):
    from pyspark.sql import functions as F

    texts = ["the old cat sat on the mat"] * 20 + ["the old cat sat on the mat", "mat the on sat cat the old"]
    rows = {r.doc_id: r.score for r in byte_ppm.score_documents(documents(spark, texts), F.col("doc_id") >= 20).collect()}
    assert rows[20] > rows[21] + 1


def test_rare_contexts_count_however_large_the_corpus(spark, monkeypatch):
    from pyspark.sql import functions as F

    texts = ["plain words " * 200] * 20 + ["zyx qvw", "zyx qvw", "zxy qwv"]
    score = lambda: {r.doc_id: r.score for r in byte_ppm.score_documents(documents(spark, texts), F.col("doc_id") > 20).collect()}
    whole = score()
    assert whole[21] > whole[22] + 1
    # The same where only a few contexts are common enough for every task to hold.
    monkeypatch.setattr(byte_ppm, "COMMON_GRAM_SHARE", 20)
    for name, value in (("MERGED_AT_ONCE", 20), ("LOOKED_UP_AT_ONCE", 5), ("BUCKET_BYTES", 500), ("SCORED_AT_ONCE", 3_000)):
        monkeypatch.setattr(byte_ppm, name, value)
    assert score() == pytest.approx(whole)


def test_scores_of_odd_rows_and_of_unseen_words(spark):
    from pyspark.sql import functions as F

    docs = documents(spark)
    rows = {r.doc_id: r for r in byte_ppm.score_documents(docs, F.col("doc_id") == 3).collect()}
    counts = Counter(w for i, t in enumerate(TEXTS) if i != 3 for w in byte_ppm.text_tokens(t))
    total = sum(counts.values())
    for i, text in enumerate(TEXTS):
        tokens = byte_ppm.text_tokens(text)
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    nothing = byte_ppm.score_documents(docs, F.lit(True)).collect()
    assert len(nothing) == len(TEXTS) and {r.n_known for r in nothing} == {0}
    assert byte_ppm.score_documents(empty(spark), F.lit(False)).count() == 0
