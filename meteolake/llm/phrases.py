"""Phrases whose words occur together far more often than apart.

Counting every run of words of a large corpus would take a row for each, nearly
all of them rare.  So a first pass only finds out which runs can be frequent: it
hashes them into buckets and keeps a Misra-Gries summary of each bucket, a table
of counters that drops the rarest when it is full.  With more counters than the
bucket's occurrences divided by the wanted frequency, no frequent run is lost.
A second pass counts exactly those that the summaries let through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meteolake.llm.common import stored

#: Words in a phrase at most.
WORDS = 5
#: Bits of the hashed set that the second pass looks runs up in: 16 MB at every
#: size of the corpus.  Rare runs that it lets through are counted and dropped.
FILTER_BITS = 27
#: Buckets at least, and bytes of text for each in a large corpus.
BUCKETS, BUCKET_BYTES = 256, 1 << 30
#: Parts in which exact counts are added up; one has to fit into a task's memory.
COUNT_BUCKETS = 1 << 12
#: Runs that a task holds before it hands their counts on.
HELD = 1 << 22
#: Bytes of text that are cut into words at a time.
CHUNK = 1 << 22
BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)


class WordHashes(dict):
    """word -> its 64-bit hash, remembered for short words; a break between pieces is 0."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word) | 1
        if len(word) <= 40:
            if len(self) >= 300_000:
                self.clear()
                self[b"."] = 0
            self[word] = value
        return value


def word_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Words and breaks of (language, text) rows, their hashes, and the language's hash beside each."""
    known = WordHashes()
    words, langs, sizes, held = [], [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            raw = text.as_py()
            found = raw.lower().translate(BREAKS).replace(b"\n", b" . ").split()
            found.append(b".")
            words += found
            langs.append(xxhash.xxh64_intdigest(lang.as_py().encode(), 1))
            sizes.append(len(found))
            held += len(raw)
            if held >= CHUNK:
                yield words, np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), np.repeat(np.array(langs, np.uint64), sizes)
                words, langs, sizes, held = [], [], [], 0
    if words:
        yield words, np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), np.repeat(np.array(langs, np.uint64), sizes)


def runs(hashes: np.ndarray, langs: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: where runs of words without a break begin, and their hashes."""
    starts, found = np.flatnonzero(hashes), None
    for size in range(1, WORDS + 1):
        if size == 1:
            found = hashes[starts] ^ langs[starts]
        else:
            after = hashes[starts + size - 1]  # a break ends the list, so this stays inside it
            going = after != 0
            starts, found, after = starts[going], found[going], after[going]
            found = found * np.uint64(0xD6E8FEB86659FD93) + after
        found = found ^ found >> np.uint64(32)
        yield size, starts, found * np.uint64(0x9E3779B97F4A7C15)


def counted(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, sorted, and how often each occurs."""
    if counts is None:
        values = np.sort(values)
    else:
        order = np.argsort(values, kind="stable")
        values, counts = values[order], counts[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    total = np.diff(np.r_[starts, len(values)]) if counts is None else np.add.reduceat(counts, starts) if len(starts) else counts
    return values[starts], total


class Summary:
    """Misra-Gries counters of one bucket; summaries of its parts are merged into it."""

    def __init__(self, mass: int, frequency: int):
        #: Twice what the guarantee needs, which leaves fewer rare runs in doubt.
        self.capacity = 2 * (mass // frequency) + 1000
        self.frequency = frequency
        self.keys, self.counts, self.lost = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting_size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.waiting_size += len(keys)
        if self.waiting_size > max(self.capacity, 1 << 18):
            self.merge()

    def merge(self) -> None:
        keys, counts = (np.concatenate(x) for x in zip((self.keys, self.counts), *self.waiting))
        self.keys, self.counts = counted(keys, counts)
        self.waiting, self.waiting_size = [], 0
        if len(self.keys) > self.capacity:
            # Take the same from all counters, so that at most ``capacity`` stay above zero.
            cut = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            stay = self.counts > cut
            self.keys, self.counts, self.lost = self.keys[stay], self.counts[stay] - cut, self.lost + int(cut)

    def frequent(self) -> np.ndarray:
        """All keys that may occur ``frequency`` times, and perhaps some that do not."""
        self.merge()
        return self.keys[self.counts + self.lost >= self.frequency]


def _bucket_counts(texts: DataFrame, bucket_bits: int) -> DataFrame:
    """Rows of (bucket, part, mass, keys, counts): first (part 0) the masses, then blocks of counted runs.

    ``keys`` are the 32 bits of a run's hash after the bucket's; ``counts``
    belong to the first keys, the others occur once.
    """
    shift, low = np.uint64(64 - bucket_bits), np.uint64(32 - bucket_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, hashes, langs in word_chunks(batches):
            for _, _, found in runs(hashes, langs):
                held.append(found)
                size += len(found)
            if size >= HELD:
                yield blocks(np.concatenate(held))
                held, size = [], 0
        if size:
            yield blocks(np.concatenate(held))

    def blocks(found: np.ndarray) -> pa.RecordBatch:
        values, counts = counted(found)
        edges = np.searchsorted(values >> shift, np.arange((1 << bucket_bits) + 1, dtype=np.uint64))
        keys, rows = (values >> low).astype("<u4"), []
        for bucket in np.flatnonzero(np.diff(edges)).tolist():
            own, often = keys[edges[bucket] : edges[bucket + 1]], counts[edges[bucket] : edges[bucket + 1]]
            again = often > 1
            rows.append((bucket, 0, int(often.sum()), None, None))
            rows.append((bucket, 1, 0, np.r_[own[again], own[~again]].tobytes(), often[again].astype("<u4").tobytes()))
        columns = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))], ["bucket", "part", "mass", "keys", "counts"])

    return texts.mapInArrow(count, "bucket long, part int, mass long, keys binary, counts binary")


def frequent_filter(texts: DataFrame, frequency: int) -> np.ndarray:
    """A set of bits that holds the hash of every run with ``frequency`` occurrences or more."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = max(BUCKETS - 1, size // BUCKET_BYTES).bit_length()
    inner_bits = FILTER_BITS - bucket_bits

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, mass, summary = None, 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket:
                    if summary:
                        yield kept(bucket, summary)
                    bucket, mass, summary = row["bucket"], 0, None
                if row["part"] == 0:
                    mass += row["mass"]
                    continue
                summary = summary or Summary(mass, frequency)
                keys, often = np.frombuffer(row["keys"], "<u4"), np.frombuffer(row["counts"], "<u4")
                summary.add(keys, np.r_[often.astype(np.int64), np.ones(len(keys) - len(often), np.int64)])
        if summary:
            yield kept(bucket, summary)

    def kept(bucket: int, summary: Summary) -> pa.RecordBatch:
        # Bits are sent as their distinct places, which are few in a small corpus.
        places = np.unique(summary.frequent() >> np.uint32(32 - inner_bits)).astype(np.int64) + (bucket << inner_bits)
        words, at = np.unique(places >> 6, return_inverse=True)
        bits = np.zeros(len(words), np.uint64)
        np.bitwise_or.at(bits, at, np.uint64(1) << (places & 63).astype(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(bits.view(np.int64))], ["at", "bits"])

    sorted_blocks = _bucket_counts(texts, bucket_bits).repartition("bucket").sortWithinPartitions("bucket", "part")
    found = sorted_blocks.mapInArrow(summarise, "at long, bits long").toArrow()  # 2^FILTER_BITS bits at most
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def run_counts(texts: DataFrame, frequency: int) -> DataFrame:
    """(lang, phrase, count) of all runs of 1 to 5 words with ``frequency`` occurrences or more.

    The row with an empty phrase holds the number of all words of the language.
    Each task adds up its own counts and sends them on in blocks, one for each
    bucket of hashes.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent_filter(texts, frequency))
    block = "bucket int, langs array<string>, phrases array<binary>, counts array<long>"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, bytes], int] = {}
        for batch in batches:
            names = {xxhash.xxh64_intdigest(x.encode(), 1): x for x in batch.column(0).unique().to_pylist()}
            for words, hashes, langs in word_chunks(iter([batch])):
                found_langs, often = np.unique(langs[hashes != 0], return_counts=True)
                for lang, n in zip(found_langs.tolist(), often.tolist()):
                    held[names[lang], b""] = held.get((names[lang], b""), 0) + n
                for size, starts, found in runs(hashes, langs):
                    place = found >> np.uint64(64 - FILTER_BITS)
                    known = shared.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) != 0
                    _, first, often = np.unique(found[known], return_index=True, return_counts=True)
                    begins = starts[known][first]
                    for lang, at, n in zip(langs[begins].tolist(), begins.tolist(), often.tolist()):
                        run = names[lang], b" ".join(words[at : at + size])
                        held[run] = held.get(run, 0) + n
                if len(held) > 300_000:
                    yield blocks(held)
                    held = {}
        if held:
            yield blocks(held)

    def blocks(held: dict[tuple[str, bytes], int]) -> pa.RecordBatch:
        dealt: dict[int, tuple[list, list, list]] = {}
        for (lang, phrase), n in held.items():
            own = dealt.setdefault(xxhash.xxh32_intdigest(phrase) % COUNT_BUCKETS, ([], [], []))
            for column, value in zip(own, (lang, phrase, n)):
                column.append(value)
        columns = [list(dealt), *map(list, zip(*dealt.values()))]
        kinds = pa.int32(), pa.list_(pa.string()), pa.list_(pa.binary()), pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["bucket", "langs", "phrases", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, total = None, {}
        for batch in batches:
            for number, *block in zip(*(batch.column(k) for k in range(4))):
                if number.as_py() != bucket:
                    yield frequent(total)
                    bucket, total = number.as_py(), {}
                for lang, phrase, n in zip(*(x.as_py() for x in block)):
                    total[lang, phrase] = total.get((lang, phrase), 0) + n
        yield frequent(total)

    def frequent(total: dict[tuple[str, bytes], int]) -> pa.RecordBatch:
        kept = [(lang, phrase.decode("utf-8", "replace"), n) for (lang, phrase), n in total.items() if n >= frequency or not phrase]
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in kept], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))], ["lang", "phrase", "count"])

    return texts.mapInArrow(count, block).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(add_up, "lang string, phrase string, count long")


def _part(begin: Column | int, size: Column) -> Column:
    return F.array_join(F.slice("words", begin, size), " ")


def collocations(docs: DataFrame, frequency: int = 100, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The phrases of each language whose words belong together most.

    Texts are lower-cased (ASCII letters), split into pieces at punctuation and
    line ends, and these into words at spaces and tabs.  A phrase has 2 to 5
    words of one piece and occurs at least ``frequency`` times.  Cut in two, it
    scores 1000 * count * all words / (count of the first part * count of the
    rest), rounded down; its lowest-scoring cut counts, the first of equal ones.
    Phrases that only ever occur inside a longer one are dropped.

    Returns the ``top`` phrases of each language: ``lang``, ``rank``,
    ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts of its parts), ``n``
    (all words) and ``score``; equal scores are ordered by count, then phrase.
    A null language is ``und``; null and empty texts have no words; repeated
    rows count each time; an empty table gives no rows; other columns are left out.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    known = stored(run_counts(texts, frequency), "phrase-counts")
    totals = known.where("phrase = ''").select("lang", F.col("count").alias("n"))
    counts = known.where("phrase <> ''").select("lang", "phrase", "count")
    phrases = known.where("phrase LIKE '% %'").select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))

    size = F.size("words")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    parts = cuts.select("lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("first"), _part(F.col("cut") + 1, size - F.col("cut")).alias("rest"))
    scored = (
        parts.join(counts.toDF("lang", "first", "l"), ["lang", "first"])
        .join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
        .join(totals, "lang")
        # Products may pass 64 bits.
        .withColumn("score", F.expr("CAST(CAST(1000 * CAST(a AS DECIMAL(20,0)) AS DECIMAL(24,0)) * CAST(n AS DECIMAL(14,0)) AS DECIMAL(38,0)) DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(18,0)))"))
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
        .select("lang", "phrase", "best.*")
    )

    shorter = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda at: _part(at, k)))))
    inside = phrases.where(size > 2).select("lang", F.col("a").alias("longer"), shorter.alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = scored.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")

    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
