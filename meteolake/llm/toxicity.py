"""Toxicity of documents, learnt from document labels and located in sentences.

Multiple-instance learning: a document is toxic if any of its sentences is.
Each sentence gets a probability from the parts of its words, a noisy-or
combines them into the document's, and only the latter is compared with the
label.  The same sentence scores then show where the offence lies.  Sentences
without evidence add nothing, so that a text is not toxic for being long.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import stored

SENTENCE = re.compile(r"[^.!?\n]+")
#: Labelled documents of each label that the model is fitted on, at most.
SAMPLE_PER_LABEL = 10_000
#: Log odds from which a sentence counts: a chance of 5 %.
EVIDENCE = -3.0
#: Word parts that carry a weight, at most.
PARTS = 4096


def word_parts(word: str) -> set[str]:
    """The word, its beginnings and its inner letter groups."""
    word = word.lower().strip(".,;:!?\"'()[]*")
    return {f"={word}", f"^{word[:4]}", f"^{word[:5]}", *(word[k : k + 5] for k in range(len(word) - 4))}


@dataclass
class Model:
    """A bias and the weight of each word part."""

    bias: float
    weights: dict[str, float]


class SentenceScorer(dict):
    """word -> its weight, remembered; scores sentences and documents."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= 1_000_000:
            self.clear()
        weights = self.model.weights
        total = self[word] = sum(weights[p] for p in word_parts(word) if p in weights)
        return total

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability of the document and the sentences that are likelier toxic than not."""
        quiet = np.logaddexp(0.0, self.model.bias) if SENTENCE.search(text) else 0.0  # once for the whole text
        if not any(map(self.__getitem__, text.split())):
            return float(-np.expm1(-quiet)), []
        spans = [m.span() for m in SENTENCE.finditer(text)]
        logits = self.model.bias + np.array([sum(map(self.__getitem__, text[a:b].split())) for a, b in spans])
        miss = np.logaddexp(0.0, logits)  # -log of the chance that a sentence is clean
        found = np.flatnonzero(logits >= 0)
        return float(-np.expm1(-quiet - miss[logits >= EVIDENCE].sum())), [(*spans[k], float(-np.expm1(-miss[k]))) for k in found]


def _part_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents of this partition each word part occurs."""
    seen: dict[str, set[str]] = {}
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            parts: set[str] = set()
            for word in set(text.as_py().split()):
                if word not in seen:
                    if len(seen) >= 200_000:
                        seen.clear()
                    seen[word] = word_parts(word)
                parts |= seen[word]
            counts[toxic].update(parts)
    clean, toxic = counts
    names = list(toxic)  # parts that occur in no toxic document can only count as absent
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([toxic[n] for n in names], pa.int64()), pa.array([clean[n] for n in names], pa.int64())], ["part", "toxic", "clean"])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_label: int = SAMPLE_PER_LABEL, rounds: int = 300) -> Model:
    """Fit the model on at most ``per_label`` documents of each label.

    The sample is drawn by a hash of the id, so it does not depend on how the
    table is stored.  Rows without a label or text are left out.  Without
    documents of both labels the model finds nothing toxic.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
    order = F.xxhash64("id")
    chosen = stored(known.where("label = 0").orderBy(order, "id").limit(per_label).union(known.where("label = 1").orderBy(order, "id").limit(per_label)), "label-sample")
    # At most 2 * per_label short rows, so the broadcast is bounded.
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "id").select("text", "label"), "toxicity-sample")
    size = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(size) < 2:
        return Model(-20.0, {})
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(toxic / (size[1] + 1 - toxic)) - F.log(clean / (size[0] + 1 - clean))
    strongest = (
        sample.mapInArrow(_part_counts, "part string, toxic long, clean long")
        .groupBy("part")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic >= 3")
        .select("part", odds.alias("odds"), (odds / F.sqrt(1 / toxic + 1 / clean)).alias("strength"))
        .where("odds > 1")
        .orderBy(F.desc("strength"), "part")
        .limit(PARTS)
        .collect()
    )
    numbers = {row["part"]: k for k, row in enumerate(strongest)}

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """By document: number of sentences, and the parts found with their sentence."""
        for batch in batches:
            sizes, where, found = [], [], []
            for text in batch.column(0):
                sentences = SENTENCE.findall(text.as_py())
                hits = [(s, numbers[p]) for s, sentence in enumerate(sentences) for word in sentence.split() for p in word_parts(word) if p in numbers]
                sizes.append(len(sentences))
                where.append([s for s, _ in hits])
                found.append([p for _, p in hits])
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(sizes, pa.int32()), pa.array(where, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.int32()))], ["label", "size", "sentences", "parts"])

    table = sample.mapInArrow(marked, "label int, size int, sentences array<int>, parts array<int>").toArrow()
    weights, bias = _train(table, np.array([row["odds"] for row in strongest]), rounds)
    return Model(bias, {part: float(w) for part, w in zip(numbers, weights) if w > 0.01})


def _train(table: pa.Table, odds: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Minimise the cross entropy of the noisy-or by gradient steps of adapted size (Adam)."""
    label = table["label"].to_numpy().astype(bool)
    sizes = table["size"].to_numpy().astype(float)
    hits = np.array([len(x) for x in table["parts"]])
    doc = np.repeat(np.arange(len(label)), hits)
    part = table["parts"].combine_chunks().flatten().to_numpy()
    sentence = table["sentences"].combine_chunks().flatten().to_numpy()
    spots, spot = np.unique(doc.astype(np.int64) << 32 | sentence, return_inverse=True)
    owner = (spots >> 32).astype(np.int64)
    silent = (sizes > 0).astype(float)  # every text has one base chance
    importance = np.where(label, 0.5 / max(label.sum(), 1), 0.5 / max((~label).sum(), 1))
    values = np.r_[np.clip(odds, 0, 3) / 4, -6.0]
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        weights, bias = values[:-1], values[-1]
        logits = bias + np.bincount(spot, weights[part], len(spots))
        miss = np.bincount(owner, np.logaddexp(0, logits), len(label)) + silent * np.logaddexp(0, bias)
        slope = importance * np.where(label, -1 / np.expm1(np.clip(miss, 1e-9, 700)), 1.0)
        pull = slope[owner] / (1 + np.exp(-np.clip(logits, -500, 500)))
        gradient = np.r_[np.bincount(part, pull[spot], len(weights)) + 1e-6 * weights, pull.sum() + (slope * silent).sum() / (1 + np.exp(-bias))]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        values = values - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        values[:-1] = np.maximum(values[:-1], 0)
    return values[:-1], float(values[-1])


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every whole text: the id column, ``score`` (0 to 1) and ``sentences``.

    ``sentences`` lists the sentences that are likelier toxic than not: begin
    and end in the text (in characters) and their own score.  Null and empty
    texts have no sentence and score 0; repeated rows give repeated results;
    other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SentenceScorer(shared.value)
        for batch in batches:
            results = [scorer.score(text.as_py()) for text in batch.column(1)]
            found = [[{"begin": a, "end": b, "score": p} for a, b, p in spans] for _, spans in results]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([p for p, _ in results], pa.float64()), pa.array(found, spots)], ["id", "score", "sentences"])

    spots = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(apply, f"id {kind}, score double, sentences array<struct<begin:int,end:int,score:double>>").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row is kept from training: a fifth of all ids, by their checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0


def drop_toxic(docs: DataFrame, model: Model, limit: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that score ``limit`` or more; all columns and clean rows stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = SentenceScorer(shared.value)
        for texts in batches:
            yield texts.map(lambda text: scorer.score(text)[0]).astype("float64")

    return docs.where(toxicity(F.coalesce(F.col(text_col), F.lit(""))) < limit)
