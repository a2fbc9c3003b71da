"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text; dynamic
programming keeps, for each position, the best score and the number of pieces
that reach it.  Only counts are carried, so nothing is traced back.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.bpe import REMEMBERED

SPACE = "▁"
#: An unknown character costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
#: No piece holds a space mark after another character, so texts can be cut there.
STRETCHES = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


def unigram_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> list[tuple[str, float]]:
    """(piece, score) of a vocabulary file's ordinary pieces; ``folder`` defaults to TOKENIZER_DIR."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    ids = range(model.get_piece_size())
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]


class PieceCounter(dict):
    """stretch of text -> number of pieces on its best path, whether it begins and whether it ends unknown."""

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, text: str) -> tuple[int, bool, bool]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[text] = self._best(text)
        return found

    def _best(self, text: str) -> tuple[int, bool, bool]:
        """Best path; of equal scores the longest last piece wins, unknown neighbours count once."""
        n = len(text)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for last, piece in self.automaton.iter(text):
            ending[last + 1].append(piece)
        score, count, unknown, first = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            best, single = None, False
            for size, value in sorted(ending[end], reverse=True):
                single |= size == 1
                total = score[end - size] + value
                if best is None or total > best:
                    best, start = total, end - size
            known = True
            if not single:
                total = score[end - 1] + self.unknown
                if best is None or total > best:
                    best, start, known = total, end - 1, False
            score[end], unknown[end] = best, not known
            count[end] = count[start] + (known or not unknown[start] or not start)
            first[end] = first[start] if start else not known
        return count[n], first[n], unknown[n]

    def count(self, text: str) -> int:
        """Pieces of a whole text, which gets a space mark in front."""
        total, open_end = 0, False
        for n, begins, ends in map(self.__getitem__, STRETCHES.findall(SPACE + text.replace(" ", SPACE)) if text else ()):
            total += n - (begins and open_end)
            open_end = ends
        return total


@lru_cache(maxsize=2)
def piece_counter(pieces: tuple[tuple[str, float], ...]) -> PieceCounter:
    """One counter per Python worker, kept across tasks."""
    return PieceCounter(pieces)


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of unigram tokens of every whole text.

    The count equals the length of the best segmentation of the text under
    ``pieces``, spaces written as the mark and one put in front.  Returns the
    id column and ``n_tokens``.  Null and empty texts count 0; repeated rows
    give repeated results; other columns are left out.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary.value)
        for batch in batches:
            counts = np.fromiter((counter.count(text.as_py()) for text in batch.column(1)), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts)], ["id", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(count, f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)
