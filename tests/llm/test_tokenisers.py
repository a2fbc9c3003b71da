"""Encodings are compared with the tokenizers library on odd texts."""

import os
import random
from array import array

from tokenizers import Tokenizer, models

from meteolake.llm import bpe, packing, token_counts

PARTS = ["a", "Th", "the", "ing", " ", "  ", "\n", "\t", "'s", "é", "é", "ß", "İ", "ΑΣ", "日本", "😀", "1", "23", ".", "!!", "<|endoftext|>", " ", "_"]


def odd_texts(count=400):
    rng = random.Random(5)
    return ["", " ", "  x", "x  ", "ab" * 2000, *("".join(rng.choices(PARTS, k=rng.randint(1, 50))) for _ in range(count))]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_byte_level_ids_and_decoding():
    own, other = bpe.ByteLevelTokenizer(bpe.vocabulary_text("byte_bpe_50k.json")), library("byte_bpe_50k.json")
    for text in odd_texts():
        ids = other.encode(text, add_special_tokens=False).ids
        assert list(array("I", own.encode(text))) == ids
        assert own.decode(own.encode(text)).decode() == other.decode(ids, skip_special_tokens=False)


def test_word_end_ids():
    own, other = packing.WordEndTokenizer(bpe.vocabulary_text("word_bpe_49k.json")), library("word_bpe_49k.json")
    for text in odd_texts():
        assert list(array("H", own.encode(text))) == other.encode(text, add_special_tokens=False).ids


def test_new_words_are_learnt_together(monkeypatch):
    # Words are merged one by one only where they are very long or beside a special token.
    monkeypatch.setattr(packing, "LEARNT_TEXT", 3000)
    own, other = packing.WordEndTokenizer(bpe.vocabulary_text("word_bpe_49k.json")), library("word_bpe_49k.json")
    alone, merge = [], own.merges.apply_to_short
    monkeypatch.setattr(own.merges, "apply_to_short", lambda symbols: alone.append(symbols) or merge(symbols))
    rng = random.Random(7)
    plain = [" ".join("".join(rng.choices("aeinrstéüß", k=rng.randint(1, 20))) for _ in range(50)) for _ in range(60)]
    assert [list(array("H", ids)) for ids in own.encode_all(plain)] == [x.ids for x in other.encode_batch(plain, add_special_tokens=False)]
    assert not alone
    texts = odd_texts()
    assert [list(array("H", ids)) for ids in own.encode_all(texts)] == [x.ids for x in other.encode_batch(texts, add_special_tokens=False)]


def test_frequent_words_stay_remembered(monkeypatch):
    monkeypatch.setattr(bpe, "RECENT", 10)
    asked = []
    memory = bpe.WordMemory(lambda word: asked.append(word) or [len(word)])
    for k in range(100):
        assert memory["often"] == memory["often"] == b"\5\0\0\0"
        assert memory["x" * (k + 6)] == (k + 6).to_bytes(4, "little")
    assert asked.count("often") == 1 and len(asked) == 101
    assert len(memory) + len(memory.aside) <= 20


def test_unigram_counts():
    pieces = token_counts.unigram_pieces()
    own = token_counts.PieceCounter(tuple(pieces))
    other = Tokenizer(models.Unigram([("<unk>", min(score for _, score in pieces)), *pieces], 0))
    for text in odd_texts():
        assert own.count(text) == (len(other.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)


def test_round_trip_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "a  b\n", "z"), (3, "a  b\n", "z")], "doc_id long, text string, ids string")
    rows = bpe.encode_and_decode(docs, bpe.vocabulary_text("byte_bpe_50k.json")).collect()
    assert sorted((r["doc_id"], r["decoded"]) for r in rows) == [(1, ""), (2, ""), (3, "a  b\n"), (3, "a  b\n")]
    assert bpe.round_trip_digests(docs.limit(0), bpe.vocabulary_text("byte_bpe_50k.json")).count() == 0


def test_packing_lays_every_token_once(spark):
    rng = random.Random(2)
    rows = [(i, None if i == 7 else "word " * rng.randint(0, 3000), rng.choice(["a", "a", "b", None]), i) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, sequence_id long").repartition(5)
    pieces = packing.pack(docs, bpe.vocabulary_text("word_bpe_49k.json"), 2, length=64).toPandas()
    for _, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == own.doc_tokens.iloc[0]
    for _, own in pieces.groupby("sequence_id"):
        own, used = own.sort_values("offset"), own.length.sum()
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert used <= 64 and used & (used - 1) == 0
    assert set(pieces.doc_id) == set(range(120))


def test_windows_keep_the_mixture():
    totals = [600_000, 300_000, 99_999, 1]
    schedule = packing.Schedule(totals, 64)
    filled = {}
    for queue, total in enumerate(totals):
        for sequence, _, length in schedule.pieces(queue, 0, total):
            window = filled.setdefault(sequence // packing.WINDOW_SEQUENCES, [0] * 4)
            window[queue] += length
    full = [w for w in filled.values() if sum(w) == 64 * packing.WINDOW_SEQUENCES]
    assert len(full) > 900 and all(abs(w[0] - 614.4) <= 2 and abs(w[1] - 307.2) <= 2 for w in full[:900])
