"""Byte-pair encoding and decoding of whole texts.

A word's symbols are merged pair by pair, always the leftmost pair of lowest
rank.  A segment tree over the ranks of adjacent pairs has that pair at its
root; a merge updates three leaves in logarithmic time, so very long words
cost no more than n log n.  Encoded words are remembered in a bounded memory,
since most of a corpus consists of words seen before.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words remembered per Python worker; the memory is emptied when full.
REMEMBERED = 1_000_000
#: Words that a ``WordMemory`` holds before it sets them aside.
RECENT = 250_000
NOTHING = 1 << 62
#: How byte-level vocabularies split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BLANK_AFTER_SPACE = regex.compile(r" (?:\s|$)")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Merges:
    """The ranked merges of a vocabulary: which pairs join, in which order, into what."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        self.ranks: dict[int, int] = {}
        self.joined: list[int] = []
        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks.setdefault(vocabulary[left] << 32 | vocabulary[right], len(self.joined))
            self.joined.append(vocabulary[left + right])
        pairs = np.fromiter(self.ranks, np.int64, len(self.ranks))
        order = np.argsort(pairs)
        #: All pairs in order, with a last one that no word has, and the rank of each.
        self.pairs = np.r_[pairs[order], NOTHING]
        self.ranks_in_order = np.r_[np.fromiter(self.ranks.values(), np.int64, len(pairs))[order], NOTHING]
        self.joined_array = np.array(self.joined, np.int64)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks_in_order[at], NOTHING)

    def apply_to_many(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same merges for many words of one length, a row each, side by side.

        Yields the numbers of rows that are complete and their symbols.
        """
        rows, ranks = np.arange(len(symbols)), self._ranks_of(symbols[:, :-1], symbols[:, 1:])
        while len(rows) and ranks.shape[1]:
            places = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), places]
            more = least < NOTHING
            if not more.all():
                yield rows[~more], symbols[~more]
                rows, symbols, ranks, places, least = rows[more], symbols[more], ranks[more], places[more], least[more]
            # Each row loses one symbol, so all stay equally long.
            at, merged, width = np.arange(len(rows)), self.joined_array[least], symbols.shape[1] - 1
            stays = np.ones(symbols.shape, bool)
            stays[at, places + 1] = False
            symbols[at, places] = merged
            symbols = symbols[stays].reshape(len(rows), width)
            stays = np.ones(ranks.shape, bool)
            stays[at, places] = False
            ranks = ranks[stays].reshape(len(rows), width - 1)
            after, before = np.flatnonzero(places < width - 1), np.flatnonzero(places)
            ranks[after, places[after]] = self._ranks_of(merged[after], symbols[after, places[after] + 1])
            ranks[before, places[before] - 1] = self._ranks_of(symbols[before, places[before] - 1], merged[before])
        yield rows, symbols

    def apply_to_short(self, symbols: list[int]) -> list[int]:
        """The same merges by scanning the ranks, which is quicker for ordinary words."""
        get, joined = self.ranks.get, self.joined
        ranks = [get(a << 32 | b, NOTHING) for a, b in zip(symbols, symbols[1:])]
        while ranks and (least := min(ranks)) < NOTHING:
            i = ranks.index(least)
            symbols[i] = merged = joined[least]
            del symbols[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get(symbols[i - 1] << 32 | merged, NOTHING)
            if i < len(ranks):
                ranks[i] = get(merged << 32 | symbols[i + 1], NOTHING)
        return symbols

    def apply(self, symbols: list[int]) -> list[int]:
        """Merge ``symbols`` until no adjacent pair can be merged."""
        n = len(symbols)
        if n < 2:
            return symbols
        ranks, joined = self.ranks, self.joined
        width = 1 << (n - 2).bit_length() if n > 2 else 1
        tree = [NOTHING] * (2 * width)
        # A leaf holds rank and position, so the least value is the leftmost lowest rank.
        for i in range(n - 1):
            rank = ranks.get(symbols[i] << 32 | symbols[i + 1])
            if rank is not None:
                tree[width + i] = rank << 32 | i
        for k in range(width - 1, 0, -1):
            a, b = tree[2 * k], tree[2 * k + 1]
            tree[k] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        symbols = symbols.copy()
        while (least := tree[1]) < NOTHING:
            i = least & 0xFFFFFFFF
            gone = after[i]
            symbols[i] = joined[least >> 32]
            symbols[gone] = -1
            right, left = after[gone], before[i]
            after[i] = right
            if right < n:
                before[right] = i
            for at, first, second in ((gone, -1, n), (i, i, right), (left, left, i)):
                if at < 0 or at > n - 2:
                    continue
                rank = ranks.get(symbols[first] << 32 | symbols[second]) if second < n else None
                value = NOTHING if rank is None else rank << 32 | at
                k = width + at
                while tree[k] != value:
                    tree[k] = value
                    if k == 1:
                        break
                    other = tree[k ^ 1]
                    value = other if other < value else value
                    k >>= 1
        return [s for s in symbols if s >= 0]


class WordMemory(dict):
    """word -> its ids as bytes; unknown words are encoded on first use.

    When ``RECENT`` words are held, they are set aside in place of those set
    aside before.  Words that occur again return from there, so frequent ones
    are never lost and rare ones take little memory.
    """

    def __init__(self, encode, width: str = "I"):
        super().__init__()
        self.encode, self.width = encode, width
        self.aside: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.aside.get(word)
        if ids is None:
            ids = array(self.width, self.encode(word)).tobytes()
        self.remember(word, ids)
        return ids

    def remember(self, word: str, ids: bytes) -> None:
        if len(self) >= RECENT:
            self.aside = dict(self)
            self.clear()
        self[word] = ids


class ByteLevelTokenizer:
    """Encodes and decodes texts with a byte-level BPE vocabulary (``tokenizer.json`` content)."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        vocabulary, letters = settings["model"]["vocab"], byte_letters()
        self.merges = Merges(vocabulary, settings["model"]["merges"])
        self.first = [vocabulary[c] for c in letters]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        value = {c: b for b, c in enumerate(letters)}
        self.spelled = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in vocabulary.items():
            self.spelled[i] = bytes(value[c] for c in token)
        for token, i in self.special.items():
            self.spelled[i] = token.encode()
        self.words = WordMemory(lambda word: self.merges.apply([self.first[b] for b in word.encode()]))
        #: Text between two spaces, with the space before it.
        self.spaced = WordMemory(lambda text: array("I", self._plain(" " + text)))

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, WORDS.findall(text)))

    def encode(self, text: str) -> bytes:
        """The text's ids as unsigned 32-bit integers."""
        if self.cut and any(token in text for token in self.special):
            return b"".join(
                array("I", [self.special[part]]).tobytes() if part in self.special else self._run(part)
                for part in self.cut.split(text)
            )
        return self._run(text)

    def _run(self, text: str) -> bytes:
        # A space before a visible character always starts a word, so the text
        # can be cut there; other white space needs the full pattern.
        if BLANK_AFTER_SPACE.search(text):
            return self._plain(text)
        head, *rest = text.split(" ")
        return self._plain(head) + b"".join(map(self.spaced.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 text that ``ids`` spell."""
        return b"".join(map(self.spelled.__getitem__, array("I", ids)))


@lru_cache(maxsize=2)
def byte_level_tokenizer(definition: str) -> ByteLevelTokenizer:
    """One tokenizer per Python worker, kept across tasks."""
    return ByteLevelTokenizer(definition)


def vocabulary_text(name: str, folder: str | None = None) -> str:
    """Content of a vocabulary file, read on the driver; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again and return both.

    Returns the id column, ``ids`` (binary, little-endian unsigned 32-bit) and
    ``decoded`` (string).  A null text counts as empty and gives no ids and an
    empty string; repeated rows give repeated results; other columns are left
    out.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_level_tokenizer(vocabulary.value)
        for batch in batches:
            ids = [tokenizer.encode(text) for text in batch.column(1).to_pylist()]
            decoded = [str(tokenizer.decode(x), "utf-8", "replace") for x in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(decoded)], ["id", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)


def round_trip_digests(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count and digests of each text's ids and of the text decoded from them.

    Like :func:`encode_and_decode`, but the ids never leave the Python worker:
    only ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` are returned.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(definition)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_level_tokenizer(vocabulary.value)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column(1):
                ids = tokenizer.encode(text.as_py())
                counts.append(len(ids) // 4)
                of_ids.append(hashlib.sha256(ids).hexdigest())
                decoded = str(tokenizer.decode(ids), "utf-8", "replace")
                of_text.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(counts, np.int64)), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)
