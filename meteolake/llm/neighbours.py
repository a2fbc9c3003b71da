"""Nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under a
leaf.  A query walks the tree best bin first: a priority queue holds the
branches seen so far, and the most promising one is opened next.  How many
leaves a query visits is widened until sample queries, checked against all
vectors, find the wanted share of their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.common import stored
from meteolake.llm.vectors import in_blocks, matrix, unpacked, usable

#: Vectors that the tree is fitted on, and queries that set the number of visits, at most.
SAMPLE, CALIBRATION = 20_000, 256
BRANCHES, LEAF_SAMPLE = 8, 100
#: Best candidates of this many queries are held in a task at a time.
HELD = 50_000
#: Queries whose walks are sent on together; each walk carries the vector.
PLANNED = 100


@dataclass
class Tree:
    """Nodes with their centre; a node without children is a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def grow(self, vectors: np.ndarray, rng: np.random.Generator) -> int:
        """Add a node for ``vectors`` and, by k-means, the nodes below it."""
        node = len(self.centres)
        self.centres.append(vectors.mean(axis=0) if len(vectors) else np.zeros(vectors.shape[1]))
        self.children.append([])
        if len(vectors) > LEAF_SAMPLE:
            centres = vectors[rng.choice(len(vectors), BRANCHES, replace=False)]
            for _ in range(10):
                nearest = self._nearest(vectors, centres)
                centres = np.array([vectors[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(BRANCHES)])
            nearest = self._nearest(vectors, centres)
            parts = [vectors[nearest == k] for k in range(BRANCHES) if (nearest == k).any()]
            if len(parts) > 1:
                self.children[node] = [self.grow(part, rng) for part in parts]
        return node

    @staticmethod
    def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector is filed under."""
        at = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            at[rows] = node
            if (below := self.children[node]) and len(rows):
                nearest = self._nearest(vectors[rows], np.array([self.centres[k] for k in below]))
                waiting += [(k, rows[nearest == i]) for i, k in enumerate(below)]
        return at

    def leaves(self, queries: np.ndarray, visits: int) -> list[list[int]]:
        """The first ``visits`` leaves of each query, best bin first."""
        promise, found = -(queries @ np.array(self.centres).T), []
        for row in promise.tolist():
            heap, seen = [(row[0], 0)], []
            while heap and len(seen) < visits:
                _, node = heapq.heappop(heap)
                if below := self.children[node]:
                    for k in below:
                        heapq.heappush(heap, (row[k], k))
                else:
                    seen.append(node)
            found.append(seen)
        return found


class Best:
    """The best candidates of each query so far."""

    def __init__(self, count: int):
        self.count, self.found = count, {}

    def add(self, queries: np.ndarray, nodes: np.ndarray, scores: np.ndarray) -> None:
        if scores.shape[1] > self.count:
            top = np.argpartition(-scores, self.count - 1, axis=1)[:, : self.count]
            # Candidates as good as the last one kept stay too: a tie goes to the smaller id.
            last = np.take_along_axis(scores, top, axis=1).min(axis=1)
        else:
            last = np.full(len(scores), -np.inf)
        for query, row, least in zip(queries.tolist(), scores, last):
            so_far = self.found.get(query)
            if so_far is not None and len(so_far) >= self.count:
                least = max(least, -so_far[-1][0])
            chosen = np.flatnonzero(row >= least)
            if len(chosen):
                new = [*(so_far or ()), *zip((-row[chosen]).tolist(), nodes[chosen].tolist())]
                new.sort()
                self.found[query] = new[: self.count]

    def rows(self) -> pa.RecordBatch:
        flat = [(query, node, -score) for query, best in self.found.items() for score, node in best]
        self.found = {}
        query, node, score = zip(*flat) if flat else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(node, pa.int64()), pa.array(score, pa.float64())], ["query", "node", "score"])


def nearest(queries: DataFrame, vectors: DataFrame, count: int = 20, recall: float = 0.97, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query.

    A query is never its own neighbour.  Returns ``query_id``, ``rank`` (from
    1), the id column and ``score``; equal scores are ranked by id.  Vectors
    that are null, zero or hold null or non-finite components take no part.
    Equal vectors are searched and scored once and then listed with all their
    ids; with fewer candidates than ``count`` all are returned; empty tables give no
    rows.
    """

    def distinct(rows: DataFrame, name: str) -> DataFrame:
        """Each vector once, with its smallest ids (enough to fill a result)."""
        chosen = rows.where(usable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
        few = chosen.withColumn("place", place).where(F.col("place") <= count + 1)
        return stored(few.groupBy("vector").agg(F.min("id").alias("node"), F.array_sort(F.collect_list("id")).alias("ids")), name)

    known, asked = distinct(vectors, "vectors"), distinct(queries, "queries").select("node", "vector")
    order = F.xxhash64("node")
    sample = matrix(known.orderBy(order).limit(SAMPLE).select("vector").toArrow()["vector"])
    tree = Tree()
    tree.grow(sample, np.random.default_rng(7))
    context = queries.sparkSession.sparkContext
    shared, deep = context.broadcast(tree), count + 1  # one more, as a query finds itself

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.leaf_of(matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], ["leaf", "node", "vector"])

    kind = known.schema["vector"].dataType.simpleString()
    by_leaf = stored(known.select("node", "vector").mapInArrow(filed, f"leaf long, node long, vector {kind}"), "vectors-by-leaf")
    visits = _calibrated_visits(tree, asked.orderBy(order).limit(CALIBRATION), by_leaf, deep, recall)

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, PLANNED):
                part = batch.slice(begin, PLANNED)
                leaves = shared.value.leaves(matrix(part.column(1)), visits)
                rows = pa.array(np.repeat(np.arange(len(leaves)), [len(x) for x in leaves]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(leaves).astype(np.int64)), part.column(0).take(rows), part.column(1).take(rows)], ["leaf", "node", "vector"])

    walks = asked.mapInArrow(planned, f"leaf long, node long, vector {kind}").withColumn("weight", F.lit(0))
    # Whole leaves side by side, so that one block meets many queries of its leaf.
    left = in_blocks(walks.repartition("leaf").sortWithinPartitions("leaf"), "leaf", "node", "vector", "weight").select("group", F.col("nodes").alias("queries"), F.col("vectors").alias("asked"))
    right = in_blocks(by_leaf.withColumn("weight", F.lit(0)).sortWithinPartitions("leaf"), "leaf", "node", "vector", "weight").select("group", "nodes", "vectors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(deep)
        for batch in batches:
            for row in batch.to_pylist():
                ids, _, wanted = unpacked(row["queries"], b"", row["asked"])
                nodes, _, others = unpacked(row["nodes"], b"", row["vectors"])
                best.add(ids, nodes, wanted @ others.T)
                if len(best.found) > HELD:
                    yield best.rows()
        yield best.rows()

    # The planner does not see that each query has many walks, and would send them all through the driver.
    found = left.hint("merge").join(right, "group").drop("group").mapInArrow(search, "query long, node long, score double")
    top = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))).where(F.col("place") <= deep)
    # From distinct vectors to rows: a query's own vector may have other ids.
    answers = top.join(known.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("found"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found"))
    answers = answers.withColumn("place", place).where(F.col("place") <= deep).groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "found", "score"))).alias("found"))
    vector_of = asked.withColumnRenamed("node", "query").join(answers, "query").select("vector", "found")
    rows = queries.where(usable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("query_id"), F.col(vector_col).alias("vector")).join(vector_of, "vector")
    others = F.slice(F.filter("found", lambda x: x["found"] != F.col("query_id")), 1, count)
    listed = rows.select("query_id", F.posexplode(others).alias("rank", "other"))
    return listed.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("other.found").alias(id_col), F.col("other.score").alias("score"))


def _calibrated_visits(tree: Tree, asked: DataFrame, by_leaf: DataFrame, count: int, recall: float) -> int:
    """Leaves to visit so that the sample queries find ``recall`` of their true neighbours."""
    table = asked.toArrow()
    if not len(table):
        return 1
    queries = matrix(table["vector"])
    shared = asked.sparkSession.sparkContext.broadcast(queries)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(count)
        for batch in batches:
            if batch.num_rows:
                # The leaf stands in for the id: only where a neighbour is filed matters.
                ids = batch.column(0).to_numpy() << 32 | np.arange(batch.num_rows)
                best.add(np.arange(len(shared.value)), ids, shared.value @ matrix(batch.column(1)).T)
        yield best.rows()

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))
    true = by_leaf.select("leaf", "vector").mapInArrow(exact, "query long, node long, score double").withColumn("place", place).where(F.col("place") <= count).collect()
    turn = [{leaf: k for k, leaf in enumerate(walk, 1)} for walk in tree.leaves(queries, len(tree.centres))]
    needed = np.sort([turn[row["query"]][row["node"] >> 32] for row in true])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])
