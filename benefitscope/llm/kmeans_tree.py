"""Approximate nearest neighbours by cosine, through a hierarchical k-means tree.

The tree is fitted on a bounded sample, but every vector is filed under its leaf. A query walks
the tree best bin first: a priority queue holds the branches seen so far, and the nearest one
is opened next. How many leaves a query visits is calibrated on sampled vectors, widening until
their recall reaches the goal. Within the visited leaves the search is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the tree is fitted on, sampled vectors per leaf, and branches per node.
SAMPLE_ROWS, LEAF_ROWS, BRANCHES = 20_000, 100, 8
#: Filed vectors per block; a leaf with more is split over several tasks.
BLOCK_ROWS = 1024


@dataclass
class Tree:
    """Nodes in arrays: centroids, and for each node its children or its leaf number."""

    centroids: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: list[int] = field(default_factory=list)
    visits: int = 1

    def add(self, centroid: np.ndarray) -> int:
        self.centroids.append(centroid)
        self.children.append([])
        self.leaves.append(-1)
        return len(self.leaves) - 1

    def assign(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches by taking the nearest branch at every node."""
        out = np.zeros(len(x), np.int32)
        open_ = [(0, np.arange(len(x)))] if self.leaves else []
        while open_:
            node, rows = open_.pop()
            below = self.children[node]
            if not below:
                out[rows] = self.leaves[node]
                continue
            near = nearest(x[rows], np.array([self.centroids[c] for c in below]))
            open_ += [(c, rows[near == i]) for i, c in enumerate(below) if (near == i).any()]
        return out

    def walk(self, q: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-bin-first walk."""
        queue = [(0.0, 0)] if self.leaves else []
        while queue:
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if not below:
                yield self.leaves[node]
                continue
            gaps = np.square(np.array([self.centroids[c] for c in below]) - q).sum(1)
            for gap, c in zip(gaps.tolist(), below, strict=True):
                heapq.heappush(queue, (gap, c))


def nearest(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmin(np.square(centers).sum(1) - 2 * x @ centers.T, axis=1)


def k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """The cluster of each vector. Starting centres are drawn far apart from each other."""
    centers = x[rng.integers(len(x))][None]
    gap = np.square(x - centers[0]).sum(1)
    while len(centers) < k and gap.sum() > 1e-12:
        centers = np.vstack([centers, x[rng.choice(len(x), p=gap / gap.sum())]])
        gap = np.minimum(gap, np.square(x - centers[-1]).sum(1))
    found = nearest(x, centers)
    for _ in range(rounds):
        centers = np.array([x[found == i].mean(0) if (found == i).any() else c for i, c in enumerate(centers)])
        again = nearest(x, centers)
        if (again == found).all():
            break
        found = again
    return found


def build_tree(x: np.ndarray, leaf_rows: int = LEAF_ROWS, branches: int = BRANCHES, seed: int = 3) -> Tree:
    """Splits the sample again and again, until a node holds few vectors or only equal ones."""
    rng, tree, n_leaves = np.random.Generator(np.random.PCG64(seed)), Tree(), 0
    open_ = [(tree.add(x.mean(0)), np.arange(len(x)))] if len(x) else []
    while open_:
        node, rows = open_.pop()
        found = k_means(x[rows], branches, rng) if len(rows) > leaf_rows else np.zeros(len(rows), int)
        parts = [rows[found == i] for i in np.unique(found)]
        if len(parts) < 2:
            tree.leaves[node], n_leaves = n_leaves, n_leaves + 1
            continue
        for part in parts:
            child = tree.add(x[part].mean(0))
            tree.children[node].append(child)
            open_.append((child, part))
    return tree


def calibrate(tree: Tree, x: np.ndarray, recall: float, k: int, queries: int = 400) -> int:
    """How many leaves to visit so that sampled vectors find the wanted share of neighbours."""
    n = min(queries, len(x))
    if n < 2:
        return max(1, sum(leaf >= 0 for leaf in tree.leaves))
    scores = x[:n] @ x.T
    scores[np.arange(n), np.arange(n)] = -np.inf
    k = min(k, len(x) - 1)
    best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    leaf = tree.assign(x)
    needed = []
    for i in range(n):
        at = {b: place for place, b in enumerate(tree.walk(x[i]), 1)}
        needed += [at[b] for b in leaf[best[i]].tolist()]
    return int(np.quantile(needed, recall, method="higher"))


def usable(vector: Column) -> Column:
    """Not NULL, not zero, and without NULL or non-finite components."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda v: v != 0), F.lit(False))


def to_matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def unit(x: np.ndarray) -> np.ndarray:
    scale = np.abs(x).max(1, keepdims=True)
    x = x / np.where(scale > 0, scale, 1)
    return x / np.sqrt(np.square(x).sum(1, keepdims=True))


def cosines(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Row-wise sums, so that equal vectors have equal scores wherever they lie."""
    return (x * q).sum(1) / (np.sqrt((q * q).sum()) * np.sqrt((x * x).sum(1)))


def fit(vectors: DataFrame, recall: float, k: int, sample_rows: int = SAMPLE_ROWS, leaf_rows: int = LEAF_ROWS) -> tuple[Tree, int]:
    """The tree and the vectors' width, the most common one of the sample."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").toArrow().column("v").combine_chunks()
    if not len(rows):
        return Tree(), 0
    widths = np.diff(rows.offsets.to_numpy())
    width = int(np.bincount(widths).argmax())
    x = unit(to_matrix(rows.filter(pa.array(widths == width)), width))
    tree = build_tree(x, leaf_rows)
    tree.visits = calibrate(tree, x, recall, k)
    return tree, width


def search(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", recall: float = 0.97, sample_rows: int = SAMPLE_ROWS, leaf_rows: int = LEAF_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k nearest other rows of each row that `is_query` picks: query_id, rank, vec_id, score.

    Scores are cosines in double precision on the given vectors; ties go to the smaller key.
    Vectors that are NULL, zero, of another width than most or hold NULL or non-finite
    components take no part, nor do rows without a key. Rows with the query's key are left out;
    repeated rows of other keys each count, repeated queries give one result. Other columns are
    ignored. Leaves are split into blocks, so equal vectors may hold any share of the rows.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
    tree, width = fit(rows, recall, k, sample_rows, leaf_rows)
    rows = rows.where(F.size("v") == width)

    def file_under(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = pa.array(tree.assign(unit(to_matrix(batch.column("v"), width))), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), leaf], names=["id", "v", "leaf"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = unit(to_matrix(batch.column("v"), width))
            leaves = [[leaf for leaf, _ in zip(tree.walk(q), range(tree.visits), strict=False)] for q in x]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(leaves, pa.list_(pa.int32()))], names=["id", "v", "leaves"])

    filed = rows.mapInArrow(file_under, "id long, v array<double>, leaf int")
    # One row per leaf, and the sample bounds the number of leaves.
    sizes = F.broadcast(filed.groupBy("leaf").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")))
    blocks = filed.join(sizes, "leaf").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).select("leaf", "block", "id", "v")
    asked = rows.where("q").dropDuplicates(["id"]).mapInArrow(spread, "id long, v array<double>, leaves array<int>")
    asked = asked.select("id", "v", F.explode("leaves").alias("leaf")).join(sizes, "leaf")
    asked = asked.select("leaf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "id", "v")

    def compare(queries: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(queries) and len(block):
            q, x = (to_matrix(t.column("v").combine_chunks(), width) for t in (queries, block))
            q_ids, ids = (t.column("id").to_numpy() for t in (queries, block))
            x_unit = unit(x)
            for at in range(0, len(q), 256):
                rough = unit(q[at : at + 256]) @ x_unit.T
                for i, row in enumerate(rough, at):
                    row[ids == q_ids[i]] = -np.inf
                    least = np.partition(row, -k)[-k] if len(row) > k else -2.0
                    near = np.flatnonzero(row >= max(least - 1e-9, -2.0))
                    exact = cosines(q[i], x[near])
                    order = np.lexsort((ids[near], -exact))[:k]
                    out.append((np.full(len(order), q_ids[i]), ids[near][order], exact[order]))
        columns = [np.concatenate(c) if out else [] for c in (zip(*out, strict=True) if out else ([], [], []))]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "vec_id", "score"])

    pairs = asked.groupBy("leaf", "block").cogroup(blocks.groupBy("leaf", "block")).applyInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
