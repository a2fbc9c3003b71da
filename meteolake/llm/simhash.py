"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set where it is set in over half the hashes of a text's
word shingles.  Two documents are linked when their fingerprints differ in few
bits.  Links are found with vantage-point trees: fingerprints are sharded by
their Hamming distance to a vantage point, and because distances obey the
triangle inequality only shards whose boundary lies within reach have to be
searched as well.

Distances between unrelated 64-bit fingerprints all lie close to 32, so one
tree over whole fingerprints would prune almost nothing.  Two fingerprints
that differ in at most k bits agree wholly on one of k + 1 bands, so there is
a tree for each band: its root keeps only points at distance 0 on that band,
its next level shards them by distance to the vantage point on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import stored, whole_groups
from meteolake.llm.components import connected_components

#: Any point will do; this one has half its bits set.
VANTAGE = 0x5A3C_96F0_C35A_0F69
#: Sets up to this size are compared directly, larger ones are split by a tree.
LEAF = 64


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of a text's word shingles: XXH64 with seed 42, majority of each bit.

    Only ASCII letters are lower-cased and only ASCII white space separates
    words.  A text with fewer words than a shingle is one shingle; without
    words the fingerprint is zero.
    """
    words = text.lower().split()
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42) if words else 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    n = len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 14):
        bits = np.unpackbits(hashes[k : k + (1 << 14)].astype(">u8").view(np.uint8))
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint long) of every whole text; a null text counts as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py(), shingle) for text in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(digest, f"id {kind}, fingerprint long")


class Forest:
    """Union-find over positions, so that a group of copies yields one edge a member."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def join(self, pairs: Iterator[tuple[int, int]]) -> None:
        for a, b in pairs:
            a, b = self.root(a), self.root(b)
            if a != b:
                self.parent[max(a, b)] = min(a, b)

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        members = [x for x, p in enumerate(self.parent) if x != p]
        return np.array(members, np.int64), np.array([self.root(x) for x in members], np.int64)


def link_within(points: np.ndarray, at: np.ndarray, reach: int, forest: Forest) -> None:
    """Connect the positions ``at`` whose points differ in at most ``reach`` bits.

    A node of the tree splits its points by distance to a vantage point; those
    closer than ``reach`` to the boundary go to both sides.  Sets that no
    longer split are searched outwards from each point, and points once
    reached are not compared again.
    """
    sets = [at]
    while sets:
        at = sets.pop()
        if len(at) > LEAF:
            distance = np.bitwise_count(points[at] ^ points[at[len(at) // 2]]).astype(np.int16)
            middle = int(np.median(distance))
            # Of a pair across the boundary, both ends lie within reach of it.
            inner, outer = at[distance <= middle + reach // 2], at[distance > middle - (reach + 1) // 2]
            # Both sides hold the boundary, so a split has to save comparisons.
            if len(inner) ** 2 + len(outer) ** 2 < 0.8 * len(at) ** 2:
                sets += [inner, outer]
                continue
        while len(at):
            front, at = at[:1], at[1:]
            while len(front) and len(at):
                point = int(front[0])
                near = np.bitwise_count(points[at] ^ points[point]) <= reach
                found = at[near]
                forest.join(zip(repeat(point), found.tolist()))
                at, front = at[~near], np.concatenate([front[1:], found])


def link_fingerprints(prints: DataFrame, reach: int) -> DataFrame:
    """Edges (src, dst) that connect all ``node``s whose ``fingerprint``s differ in at most ``reach`` bits."""
    width = 2 * (reach + 1)
    cuts = [64 * k // (reach + 1) for k in range(reach + 2)]
    bands = F.array(*(F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << (b - a)) - 1 if b - a < 64 else -1) for a, b in zip(cuts, cuts[1:])))
    away = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(VANTAGE)))
    shells = F.array_distinct(F.array((away / width).cast("int"), ((away + reach) / width).cast("int")))
    shards = (
        prints.select("node", "fingerprint", F.posexplode(bands).alias("band", "value"), shells.alias("shells"))
        .select("node", "fingerprint", F.xxhash64("band", "value").alias("tree"), F.explode("shells").alias("shell"))
        .repartition("tree", "shell")
        .sortWithinPartitions("tree", "shell")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["tree", "shell"]):
            nodes, points = table["node"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
            tree, shell = table["tree"].to_numpy(), table["shell"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (tree[1:] != tree[:-1]) | (shell[1:] != shell[:-1])])
            sizes, forest = np.diff(np.r_[starts, len(nodes)]), Forest(len(nodes))

            # Small groups side by side: each row with the k-th row after it.
            rest = np.repeat(np.where(sizes <= LEAF, starts + sizes, 0), sizes) - np.arange(len(nodes))
            rows, k = np.flatnonzero(rest > 1), 1
            while len(rows):
                near = rows[np.bitwise_count(points[rows] ^ points[rows + k]) <= reach]
                forest.join(zip(near.tolist(), (near + k).tolist()))
                k += 1
                rows = rows[rest[rows] > k]
            for g in np.flatnonzero(sizes > LEAF):
                link_within(points, np.arange(starts[g], starts[g] + sizes[g]), reach, forest)
            members, roots = forest.edges()
            yield pa.RecordBatch.from_arrays([pa.array(nodes[members]), pa.array(nodes[roots])], ["src", "dst"])

    return shards.mapInArrow(search, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = 4, reach: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Two fingerprints link when they differ in at most ``reach`` bits.  Returns
    one row per row of ``docs``: the id column (a long), ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id of the group.  Null and empty texts
    have fingerprint zero and link like any other; repeated rows are kept;
    an empty table gives no rows; other columns are left out.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    # Equal fingerprints are one node, named by their smallest id.
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "fingerprint-nodes")
    found = connected_components(link_fingerprints(nodes, reach))
    grouped = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(grouped, "fingerprint").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, reach: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the near-duplicates: of each group the smallest id stays."""
    groups = near_duplicates(docs.select(id_col, text_col), shingle, reach, id_col, text_col)
    return docs.join(groups.where(F.col("component_id") != F.col(id_col)).select(id_col), id_col, "left_anti")
