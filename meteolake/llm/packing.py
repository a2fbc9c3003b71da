"""Packing tokenised documents into fixed-length training sequences.

Every source is a queue of tokens.  A window of consecutive sequences takes
from each queue its share of the target mixture (by default the corpus's own);
what a share leaves over after rounding is carried as a deficit into the next
windows.  The pattern of shares repeats, so the place of any token follows by
arithmetic from its position in its queue: all tasks fill the same windows
side by side, and the deficits carry across partitions without a sequential
pass.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.bpe import Merges, WordMemory, byte_letters
from meteolake.llm.common import stored

#: Own queues go to the sources with most documents; all others share the last queue.
QUEUES = 256
#: Sequences in a window, and windows after which the pattern of shares repeats.
WINDOW_SEQUENCES = 16
CYCLE = 64
#: Letters of text whose new words are learnt at once, the longest words learnt so, and how many of one length side by side.
LEARNT_TEXT, LEARNT_LETTERS, LEARNT_TOGETHER = 4_000_000, 64, 5000

PIECE_SCHEMA = "id {0}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def normalised(text: str) -> str:
    """Composed and in lower case, character by character: the ending form of sigma is not used."""
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()


class WordEndTokenizer:
    """Encodes texts with a BPE vocabulary whose words end in a marked symbol.

    White space only separates words, so the text between two spaces can be
    encoded by itself and remembered.
    """

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model = settings["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.letters = byte_letters()
        self.inner = [vocabulary[c] for c in self.letters]
        self.final = [vocabulary[c + end] for c in self.letters]
        self.merges = Merges(vocabulary, model["merges"])
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pattern = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.words_and_spaces = regex.compile(self.pattern.pattern + "| ")
        #: Two bytes hold an id of a small vocabulary.
        self.code = "H" if max([*vocabulary.values(), *self.special.values()]) < 1 << 16 else "I"
        self.words = WordMemory(self._word, self.code)
        self.spaced = WordMemory(self._text, self.code)

    def _word(self, word: str) -> list[int]:
        spelled = word.encode()
        symbols = [self.inner[b] for b in spelled]
        symbols[-1] = self.final[spelled[-1]]
        return self.merges.apply_to_short(symbols) if len(symbols) < 100 else self.merges.apply(symbols)

    def _text(self, text: str) -> array:
        if any(token in text for token in self.special):
            found = b"".join(array(self.code, [self.special[x]]).tobytes() if x in self.special else self._plain(x) for x in self.cut.split(text))
        else:
            found = self._plain(text)
        return array(self.code, found)

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.pattern.findall(normalised(text))))

    def learn(self, texts: list[str]) -> None:
        """Remember what is new in ``texts``, which takes less time for many words at once than for each when it is met."""
        parts: set[str] = set()
        for text in texts:
            parts.update(text.split(" "))
        new = [part for part in parts if part not in self.spaced and part not in self.spaced.aside]
        if any(token in part for token in self.special for part in new):
            new = [part for part in new if not any(token in part for token in self.special)]
        # One pass over all parts; a space stays between them.
        found = self.words_and_spaces.findall(normalised(" ".join(new)))
        by_length: dict[int, list[str]] = {}
        for word in set(found):
            if word not in self.words and word not in self.words.aside and word != " ":
                by_length.setdefault(len(word.encode()), []).append(word)
        for length, words in by_length.items():
            for begin in range(0, len(words) if length <= LEARNT_LETTERS else 0, LEARNT_TOGETHER):
                self._learn_words(words[begin : begin + LEARNT_TOGETHER], length)
        begin, ends = 0, [k for k, word in enumerate(found) if word == " "]
        for part, end in zip(new, [*ends, len(found)]):
            self.spaced.remember(part, b"".join(map(self.words.__getitem__, found[begin:end])))
            begin = end + 1

    def _learn_words(self, words: list[str], length: int) -> None:
        """Remember words of ``length`` bytes."""
        letters = np.frombuffer("".join(words).encode(), np.uint8).reshape(-1, length)
        symbols = np.array(self.inner)[letters]
        symbols[:, -1] = np.array(self.final)[letters[:, -1]]
        for rows, merged in self.merges.apply_to_many(symbols):
            ids, width = merged.astype(self.code).tobytes(), merged.shape[1] * array(self.code).itemsize
            for k, row in enumerate(rows.tolist()):
                self.words.remember(words[row], ids[k * width : (k + 1) * width])

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.spaced.__getitem__, text.split(" ")))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """``encode`` for each text; new words are learnt from many texts at once."""
        held, letters = [], 0
        for text in texts:
            held.append(text)
            letters += len(text)
            if letters >= LEARNT_TEXT:
                self.learn(held)
                yield from map(self.encode, held)
                held, letters = [], 0
        self.learn(held)
        yield from map(self.encode, held)


@lru_cache(maxsize=2)
def word_end_tokenizer(definition: str) -> WordEndTokenizer:
    """One tokenizer per Python worker, kept across tasks."""
    return WordEndTokenizer(definition)


@dataclass
class Level:
    """A stretch of windows with one pattern of shares."""

    first_window: int
    windows: int  # in one repetition
    begins: list[int]  # by queue: its first token in this stretch
    ends: list[int]
    taken: list[list[int]]  # by queue: tokens taken before each window of a repetition
    lies: list[list[int]]  # by queue: where its tokens begin in each window


class Schedule:
    """Says where each token of each queue goes."""

    def __init__(self, totals: list[int], length: int, shares: list[float] | None = None):
        self.length, self.window = length, length * WINDOW_SEQUENCES
        self.levels: list[Level] = []
        done, first = [0] * len(totals), 0
        while (left := sum(totals) - sum(done)) >= self.window:
            rest = [t - d for t, d in zip(totals, done)]
            windows = min(CYCLE, left // self.window)
            quanta = self._quanta(shares or rest, windows)
            times = min(r // q for r, q in zip(rest, quanta) if q)
            if not times:  # a source has run dry: mix what is left in proportion
                quanta = self._quanta(rest, windows)
                times = min(r // q for r, q in zip(rest, quanta) if q)
                shares = None
            taken = self._taken(quanta, windows)
            sizes = np.diff(taken, axis=1)
            lies = np.cumsum(sizes, axis=0) - sizes
            ends = [d + times * q for d, q in zip(done, quanta)]
            self.levels.append(Level(first, windows, done, ends, taken.tolist(), lies.tolist()))
            done, first = ends, first + times * windows
        self.first_rest = first * WINDOW_SEQUENCES
        #: Less than a window is left; it is laid out queue by queue.
        self.rest_begins = [sum(t - d for t, d in zip(totals[:k], done[:k])) for k in range(len(totals))]
        self.rest_from = done
        self.rest_total = sum(totals) - sum(done)

    def _quanta(self, weights: list, windows: int) -> list[int]:
        """Tokens of each queue in one repetition; odd tokens go to the largest queues."""
        size, whole = windows * self.window, sum(weights)
        exact = [w * size / whole if isinstance(w, float) else w * size // whole for w in weights]
        quanta = [int(x) for x in exact]
        broken = [k for k, w in enumerate(weights) if (w * size) % whole]
        for k in sorted(broken, key=lambda k: -weights[k])[: size - sum(quanta)]:
            quanta[k] += 1
        quanta[max(range(len(quanta)), key=quanta.__getitem__)] += size - sum(quanta)
        return quanta

    def _taken(self, quanta: list[int], windows: int) -> np.ndarray:
        """Each queue gets its quantum in every window and carries the fraction on.

        The largest queue fills what the others leave.  With at most QUEUES
        queues it has more tokens in a window than there are fractions.
        """
        at = np.arange(windows + 1)
        taken = np.array([at * q // windows for q in quanta])
        largest = int(np.argmax(quanta))
        taken[largest] += at * self.window - taken.sum(axis=0)
        return taken

    def pieces(self, queue: int, at: int, size: int) -> Iterator[tuple[int, int, int]]:
        """(sequence, offset, length) for ``size`` tokens from position ``at`` of a queue."""
        for level in self.levels:
            begin, end, taken = level.begins[queue], level.ends[queue], level.taken[queue]
            while size and begin <= at < end:
                turn, within = divmod(at - begin, taken[-1])
                window = bisect_right(taken, within) - 1
                place = level.lies[queue][window] + within - taken[window]
                sequence, offset = divmod(place, self.length)
                length = min(size, taken[window + 1] - within, self.length - offset)
                number = level.first_window + turn * level.windows + window
                yield number * WINDOW_SEQUENCES + sequence, offset, length
                at, size = at + length, size - length
        while size:
            place = self.rest_begins[queue] + at - self.rest_from[queue]
            sequence, offset, room = self._rest_sequence(place)
            length = min(size, room)
            yield self.first_rest + sequence, offset, length
            at, size = at + length, size - length

    def _rest_sequence(self, place: int) -> tuple[int, int, int]:
        """Full sequences, then ever smaller powers of two, so that nothing is padded."""
        sequence, offset = divmod(place, self.length)
        begin = sequence * self.length
        room = min(self.length, self.rest_total - begin)
        while room < self.length:
            part = 1 << (room.bit_length() - 1)
            if offset < part:
                return sequence, offset, part - offset
            offset, room, sequence = offset - part, room - part, sequence + 1
        return sequence, offset, room - offset


def tokenised(docs: DataFrame, definition: str, end_id: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Each document's ids, its queue, and the tokens before it in its part of that queue."""
    own = docs.groupBy(F.col(source_col).alias("source")).count().orderBy(F.desc("count"), "source").limit(QUEUES - 1).collect()
    queues = {row["source"]: k for k, row in enumerate(own)}
    vocabulary = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_end_tokenizer(vocabulary.value)
        end = array(tokenizer.code, [end_id]).tobytes()
        part, seen = TaskContext.get().partitionId(), [0] * QUEUES
        for batch in batches:
            ids, queue_of, before, sizes = [], [], [], []
            texts = tokenizer.encode_all(text.as_py() for text in batch.column(1))
            for found, source in zip(texts, batch.column(2).to_pylist()):
                found += end
                size, queue = len(found) // len(end), queues.get(source, QUEUES - 1)
                ids.append(found)
                queue_of.append(queue)
                before.append(seen[queue])
                sizes.append(size)
                seen[queue] += size
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(queue_of, pa.int32()), pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64()), pa.array(sizes, pa.int64()), pa.array([len(end)] * len(ids), pa.int32()), pa.array(ids, pa.binary())],
                ["id", "queue", "part", "before", "size", "width", "ids"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(source_col).alias("source"))
    return rows.mapInArrow(encode, f"id {kind}, queue int, part int, before long, size long, width int, ids binary")


def pack(
    docs: DataFrame,
    definition: str,
    end_id: int,
    length: int = 4096,
    shares: dict[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Lay every token of every document into sequences of at most ``length``.

    ``definition`` is the tokenizer's JSON; ``end_id`` follows each document.
    ``shares`` sets the target mixture by source (sources left out share
    nothing until the others run dry); without it the corpus's own mixture
    holds in every window.  Returns one row per piece: the id column,
    ``start`` and ``length`` in the document, ``ids_crc32`` of its ids as
    little-endian unsigned 32-bit integers, ``doc_tokens``, ``sequence_id`` and
    ``offset``.  All sequences are full but at most a dozen, whose lengths are
    powers of two.  A null text is an empty one and gives its end id alone; a
    null source is a source of its own; repeated rows are packed each; an
    empty table gives no rows.
    """
    ready = stored(tokenised(docs, definition, end_id, id_col, text_col, source_col), "tokens")
    sums = stored(ready.groupBy("queue", "part").agg(F.sum("size").alias("tokens")), "queue-parts")
    totals = [0] * QUEUES
    for row in sums.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect():  # at most QUEUES rows
        totals[row["queue"]] = row["tokens"]
    target = None
    if shares:
        own = docs.groupBy(F.col(source_col).alias("source")).count().orderBy(F.desc("count"), "source").limit(QUEUES - 1).collect()
        target = [float(shares.get(row["source"], 0.0)) for row in own]
        target += [0.0] * (QUEUES - len(target))
    plan = docs.sparkSession.sparkContext.broadcast(Schedule(totals, length, target))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored(sums.select("queue", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("begin")), "queue-begins")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schedule = plan.value
        for batch in batches:
            rows, out = batch.to_pydict(), [[] for _ in range(7)]
            for i, queue, at, size, width, ids in zip(rows["id"], rows["queue"], rows["at"], rows["size"], rows["width"], rows["ids"]):
                ids, start = np.frombuffer(ids, f"<u{width}").astype("<u4"), 0
                for sequence, offset, n in schedule.pieces(queue, at, size):
                    for column, value in zip(out, (i, start, n, zlib.crc32(ids[start : start + n]), size, sequence, offset)):
                        column.append(value)
                    start += n
            yield pa.RecordBatch.from_arrays([pa.array(out[0], batch.schema.field("id").type), *(pa.array(c, pa.int64()) for c in out[1:])], names)

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    placed = ready.join(begins, ["queue", "part"]).select("id", "queue", (F.col("begin") + F.col("before")).alias("at"), "size", "width", "ids")
    return placed.mapInArrow(place, PIECE_SCHEMA.format(docs.schema[id_col].dataType.simpleString())).withColumnRenamed("id", id_col)
