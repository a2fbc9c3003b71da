"""Near-duplicate embeddings by sorted projection passes.

Each pass draws random hyperplanes, writes on which side of each a vector lies
as one number, sorts all vectors by it and compares every vector with its next
neighbours in that order.  Similar vectors agree on most sides, so over a few
passes they meet in some window.  Verified pairs of all passes are united.
The larger the table, the more vectors lie between two similar ones, so passes
are added until the similar pairs of a sample, compared with all vectors, are
connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.common import stored
from meteolake.llm.components import connected_components
from meteolake.llm.simhash import Forest
from meteolake.llm.vectors import in_blocks, matrix, unpacked, usable

#: Passes between two looks at the sample, and neighbours compared in each.
PASSES, WINDOW = 12, 32
#: Vectors in the sample, and similar ones of each that have to be found.
SAMPLE, PARTNERS = 1000, 8


def _one_pass(classes: DataFrame, number: int, least: float) -> DataFrame:
    """Edges between classes that lie close together in one random order."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(2))
            planes = np.random.default_rng(1000 + number).standard_normal((vectors.shape[1], 63))
            sides = (vectors @ planes > 0) if len(vectors) else np.zeros((0, 63), bool)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sides @ (1 << np.arange(62, -1, -1, dtype=np.int64)))], ["label", "node", "vector", "key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Edges, and without a ``src`` the rows at both ends of the partition."""
        held: pa.Table | None = None
        seen, part = 0, TaskContext.get().partitionId()

        def ends(rows: pa.Table, place: int) -> Iterator[pa.RecordBatch]:
            count = len(rows)
            columns = [pa.nulls(count, pa.int64()), rows["node"], pa.array(np.full(count, part, np.int32)), pa.array(np.arange(place, place + count)), rows["label"], rows["vector"]]
            yield from pa.table(columns, names).to_batches()

        for batch in batches:
            if seen < WINDOW:
                yield from ends(pa.Table.from_batches([batch.slice(0, WINDOW - seen)]), seen)
            seen += batch.num_rows
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            held = rows.slice(max(0, len(rows) - WINDOW))
            vectors, labels, nodes = matrix(rows["vector"]), rows["label"].to_numpy(), rows["node"].to_numpy()
            if not len(vectors):
                continue
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            forest = Forest(len(nodes))
            for k in range(1, min(WINDOW + 1, len(nodes))):
                near = np.flatnonzero((np.einsum("ij,ij->i", vectors[k:], vectors[:-k]) >= least) & (labels[k:] == labels[:-k]))
                forest.join(zip(near.tolist(), (near + k).tolist()))
            members, roots = forest.edges()
            blank = [pa.nulls(len(members), kind) for kind in (pa.int32(), pa.int64(), rows["label"].type, rows["vector"].type)]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[members]), pa.array(nodes[roots]), *blank], names)
        if seen > WINDOW:
            last = held.slice(max(0, len(held) - (seen - WINDOW)))
            yield from ends(last, seen - len(last))

    names = ["src", "dst", "part", "place", "label", "vector"]
    schema = classes.select("label", "node", "vector")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.schema)
    ordered = schema.mapInArrow(keyed, f"{kinds}, key long").repartitionByRange("label", "key").sortWithinPartitions("label", "key", "node")
    label, _, vector = kinds.split(", ")
    compared = f"src long, dst long, part int, place long, {label}, {vector}"
    found = stored(ordered.mapInArrow(compare, compared), "vector-edges")
    # The ends of all partitions in order, a few rows each: neighbours that a partition's edge kept apart.
    ends = found.where("src is null").select("label", F.col("dst").alias("node"), "vector", "part", "place").repartition(1).sortWithinPartitions("part", "place")
    across = ends.select("label", "node", "vector").mapInArrow(compare, compared)
    return found.where("src is not null").select("src", "dst").union(stored(across.where("src is not null").select("src", "dst"), "vector-edges-across"))


def _sample_pairs(classes: DataFrame, least: float) -> DataFrame:
    """(src, dst): a sample of vectors with some of the vectors similar to them, looked for among all."""
    sample = classes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("label", "node", "vector").toArrow()
    asked = matrix(sample["vector"])
    asked /= np.linalg.norm(asked, axis=1, keepdims=True)
    shared = classes.sparkSession.sparkContext.broadcast((sample["label"].to_numpy(), sample["node"].to_numpy(), asked))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, nodes, asked = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, others = matrix(batch.column(2)), batch.column(1).to_numpy()
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            # Pairs at the very limit depend on rounding.
            near = (asked @ vectors.T >= least + 1e-9) & (labels[:, None] == batch.column(0).to_numpy(zero_copy_only=False)) & (nodes[:, None] != others)
            one, two = np.nonzero(near)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[one]), pa.array(others[two])], ["src", "dst"])

    place = F.row_number().over(Window.partitionBy("src").orderBy(F.xxhash64("dst")))
    found = classes.select("label", "node", "vector").mapInArrow(compare, "src long, dst long")
    return stored(found.withColumn("place", place).where(F.col("place") <= PARTNERS).drop("place"), "vector-sample")


def _connected(pairs: DataFrame, groups: DataFrame) -> float:
    """Share of the pairs whose ends are in one group."""
    one, two = groups.toDF("src", "one"), groups.toDF("dst", "two")
    return pairs.join(one, "src", "left").join(two, "dst", "left").agg(F.avg(F.coalesce(F.col("one") == F.col("two"), F.lit(False)).cast("int"))).first()[0]


def _links(members: DataFrame, least: float) -> DataFrame:
    """(node, links): rows of other classes that each class is linked with.

    Vectors within half the largest linked angle of their group's first vector
    are all linked with each other, so they are only counted.  The others are
    compared with their whole group, block by block.
    """
    half = math.cos(math.acos(least) / 2) + 1e-9
    first = members.where("node = component").select("component", F.col("unit").alias("centre"))
    product = F.aggregate(F.zip_with("unit", "centre", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    placed = stored(members.join(first, "component").withColumn("core", product >= half).drop("centre", "unit"), "vector-groups")
    mass = placed.where("core").groupBy("component").agg(F.sum("size").alias("mass"))
    counted = placed.where("core").join(mass, "component").select("node", (F.col("mass") - F.col("size")).alias("links"))
    fringe = in_blocks(placed.where("not core"), "component", "node", "vector", "size").toDF("group", "nodes_a", "sizes_a", "vectors_a")
    whole = in_blocks(placed.withColumn("signed", F.when(F.col("core"), F.col("size")).otherwise(-F.col("size"))), "component", "node", "vector", "signed")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, size_a, left = unpacked(row["nodes_a"], row["sizes_a"], row["vectors_a"])
                b, size_b, right = unpacked(row["nodes"], row["weights"], row["vectors"])
                left /= np.linalg.norm(left, axis=1, keepdims=True)
                right /= np.linalg.norm(right, axis=1, keepdims=True)
                near = (left @ right.T >= least) & (a[:, None] != b)
                core = size_b > 0  # a core vector has no comparison of its own
                yield pa.RecordBatch.from_arrays([pa.array(np.r_[a, b[core]]), pa.array(np.r_[near @ np.abs(size_b), size_a @ near[:, core]])], ["node", "links"])

    compared = fringe.join(whole, "group").drop("group").mapInArrow(compare, "node long, links long")
    return counted.union(compared).groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicates(vectors: DataFrame, least: float = 0.93, passes: int = PASSES, recall: float = 0.99, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Groups of vectors with equal label and a cosine of at least ``least``.

    Returns one row per vector: the id column, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (whether the id is that one).  Vectors that are null, zero or hold null or
    non-finite components, and those without a label, link with nothing.
    Equal vectors are compared once; an empty table gives no rows.  Passes are
    made ``passes`` at a time until ``recall`` of a sample's links are found.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    linked = rows.where(usable(F.col("vector")) & F.col("label").isNotNull())
    classes = stored(linked.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("size")), "vector-classes")
    pairs, edges, groups, done = _sample_pairs(classes, least), None, None, 0
    some = not pairs.isEmpty()
    while groups is None or some and _connected(pairs, groups) < recall:
        for number in range(done, done + passes):  # one after the other, so that their shuffles do not pile up
            found = _one_pass(classes, number, least)
            edges = found if edges is None else edges.union(found)
        done += passes
        groups = connected_components(edges)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    unit = F.transform("vector", lambda x: x.cast("double") / F.col("length"))
    members = classes.join(groups, "node").withColumn("length", length).withColumn("unit", unit).drop("length")
    found = stored(classes.join(groups, "node", "left").join(_links(members, least), "node", "left").select("label", "vector", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("links")), "vector-links")
    joined = linked.join(found, ["label", "vector"]).select("id", "links", "component")
    alone = rows.where(~usable(F.col("vector")) | F.col("label").isNull()).select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    return joined.union(alone).select(F.col("id").alias(id_col), F.col("links").alias("n_links"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
