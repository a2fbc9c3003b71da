"""Helpers for tables of embedding vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors in a block at most.
BLOCK = 1024


def usable(vector: Column) -> Column:
    """Whether a vector is there, has a direction and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def in_blocks(rows: DataFrame, group: str, node: str, vector: str, weight: str) -> DataFrame:
    """Pack vectors by group: (group, nodes, weights, vectors) with up to BLOCK rows each.

    The numbers are held as bytes (64-bit integers and 32-bit floats).  A large
    group has many blocks, which different tasks can work on.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            groups, nodes, weights = (batch.column(k).to_numpy() for k in (0, 1, 3))
            vectors, order = matrix(batch.column(2)).astype("<f4"), np.argsort(groups, kind="stable")
            ends = np.r_[np.flatnonzero(np.diff(groups[order])) + 1, len(order)]
            out, begin = [[], [], [], []], 0
            for end in ends:
                for a in range(begin, end, BLOCK):
                    chosen = order[a : min(a + BLOCK, end)]
                    for column, value in zip(out, (int(groups[chosen[0]]), nodes[chosen].tobytes(), weights[chosen].tobytes(), vectors[chosen].tobytes())):
                        column.append(value)
                begin = end
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, (pa.int64(), *[pa.binary()] * 3))], ["group", "nodes", "weights", "vectors"])

    chosen = rows.select(F.col(group).cast("long"), F.col(node).cast("long"), vector, F.col(weight).cast("long"))
    return chosen.mapInArrow(pack, "group long, nodes binary, weights binary, vectors binary")


def unpacked(nodes: bytes, weights: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The arrays of one block."""
    ids = np.frombuffer(nodes, np.int64)
    return ids, np.frombuffer(weights, np.int64), np.frombuffer(vectors, "<f4").reshape(len(ids), -1).astype(np.float64)
