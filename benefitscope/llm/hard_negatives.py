"""Mines hard negatives: rows of another label that score high against an anchor, but not too high.

Vectors are rounded down to integers, so scores are exact. Each row stores its angles to a few
reference directions. The triangle inequality turns an anchor's and a row's angles to a
reference into an interval for the angle between the two, and with their norms into bounds of
their score. Only rows whose bounds overlap a window of wanted scores are scored.

Rows are kept in cells, by the nearest reference and the angle to it. An anchor visits those
cells that its window overlaps; in a cell, the same test rules out tiles of rows. Cells of any
size are split into blocks, and each task compares one block with one part of its anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benefitscope.session import new_work_dir

#: Rows that references and first thresholds are taken from, and the number of references.
SAMPLE_ROWS, REFERENCES = 2_048, 16
#: Rows of a cell that are aimed at, and the most cells to a reference.
CELL_ROWS, MAX_RINGS = 8_192, 256
#: Rows and anchors that one task compares, and rows that are scored or ruled out together.
BLOCK_ROWS, BLOCK_ANCHORS, TILE_ROWS = 16_384, 2_048, 512
#: Integers beyond this count as this, so that scores fit into 64 bits.
LARGEST = 1 << 26
#: Margin for rounding: of angles, in radians, and of scores, relative to both norms.
ANGLE_MARGIN, SCORE_MARGIN = 1e-5, 1e-9
NONE = np.iinfo(np.int64).min


def dense(lists: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; shorter lists end in zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    rows = np.repeat(np.arange(len(lists)), sizes)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def angles_to(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to unit vectors; a zero vector is at right angles to all."""
    norms = np.linalg.norm(vectors, axis=1)
    return norms, np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def choose_references(sample: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors along the means of groups of similar sample rows."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0][:, None]
    if not len(units):
        return np.eye(1, sample.shape[1])
    chosen = [0]
    nearest = units @ units[0]
    while len(chosen) < count and nearest.min() < 1 - 1e-9:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    references = units[chosen]
    for _ in range(8):
        sums = np.zeros_like(references)
        np.add.at(sums, (units @ references.T).argmax(1), units)
        sizes = np.linalg.norm(sums, axis=1)
        references = np.where(sizes[:, None] > 1e-9, sums / np.maximum(sizes, 1e-9)[:, None], references)
    return references


def score_bounds(norms: np.ndarray, angles: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the scores between vectors and groups of rows, as matrices.

    A group's angles to each reference lie between `low` and `high`, and its norms between
    `least` and `most`.
    """
    nearest, farthest = np.zeros((len(norms), len(least))), np.full((len(norms), len(least)), np.pi)
    for r in range(angles.shape[1]):
        own = angles[:, r, None]
        np.maximum(nearest, np.maximum(own - high[:, r], low[:, r] - own), out=nearest)
        np.minimum(farthest, np.minimum(own + high[:, r], 2 * np.pi - own - low[:, r]), out=farthest)
    top, bottom = np.cos(np.maximum(nearest - ANGLE_MARGIN, 0)), np.cos(np.minimum(farthest + ANGLE_MARGIN, np.pi))
    margin = 1 + SCORE_MARGIN * norms[:, None] * most
    upper = norms[:, None] * top * np.where(top > 0, most, least) + margin
    return norms[:, None] * bottom * np.where(bottom > 0, least, most) - margin, upper


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of integer vectors, exactly."""
    largest = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if float(largest) ** 2 * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


@dataclass
class Rows:
    """Keys, labels, integer vectors, norms and stored angles of some rows."""

    keys: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch) -> Rows:
        number = lambda name: table.column(name).to_numpy()
        codes = np.frombuffer(b"".join(table.column("codes").to_pylist()), "<i4").reshape(len(table), -1)
        angles = np.frombuffer(b"".join(table.column("angles").to_pylist()), "<f4").reshape(len(table), -1)
        return cls(number("key"), number("label"), codes, number("norm"), angles.astype(float))

    def __getitem__(self, at: np.ndarray) -> Rows:
        return Rows(self.keys[at], self.labels[at], self.codes[at], self.norms[at], self.angles[at])

    def __len__(self) -> int:
        return len(self.keys)


def best_in_windows(anchors: Rows, rows: Rows, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and scores of the k best rows in each anchor's windows; NONE fills missing places.

    `low` and `high` have a row for each anchor and a column for each window.
    """
    shape = (*low.shape, k)
    keys, scores = np.full(shape, np.iinfo(np.int64).max), np.full(shape, NONE)
    order = np.lexsort((rows.angles[:, 0], rows.angles.argmin(1))) if len(rows) else np.zeros(0, int)
    for start in range(0, len(rows), TILE_ROWS):
        at = order[start : start + TILE_ROWS]
        tile = rows[at[np.argsort(rows.keys[at])]]
        summary = tile.angles.min(0)[None], tile.angles.max(0)[None], tile.norms.min()[None], tile.norms.max()[None]
        lower, upper = score_bounds(anchors.norms, anchors.angles, *summary)
        open_ = np.flatnonzero(((upper >= np.maximum(low, scores[:, :, -1])) & (lower <= high) & (low <= high)).any(1))
        if not len(open_):
            continue
        found = products(anchors.codes[open_], tile.codes)
        fits = (anchors.labels[open_, None] == tile.labels) == same_label
        fits &= anchors.keys[open_, None] != tile.keys
        line = np.arange(len(open_))
        for w in range(low.shape[1]):
            left = np.where(fits & (found >= low[open_, w, None]) & (found <= high[open_, w, None]), found, NONE)
            both_scores, both_keys = [scores[open_, w]], [keys[open_, w]]
            for _ in range(min(k, len(tile))):
                best = left.argmax(1)  # the first of equal ones, which has the least key
                value = left[line, best]
                if (value == NONE).all():
                    break
                both_scores.append(value[:, None])
                both_keys.append(np.where(value == NONE, np.iinfo(np.int64).max, tile.keys[best])[:, None])
                left[line, best] = NONE
            s, i = np.hstack(both_scores), np.hstack(both_keys)
            first = np.lexsort((i, ~s), axis=1)[:, :k]  # ~s falls as s rises
            scores[open_, w], keys[open_, w] = np.take_along_axis(s, first, 1), np.take_along_axis(i, first, 1)
    return keys, scores


STORED = "key long, label long, codes binary, norm double, angles binary, cell int"


def _stored(vectors: DataFrame, width: int, scale: float, references: np.ndarray, edges: np.ndarray) -> DataFrame:
    """Integer vectors with norms, angles to the references, and cells."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = to_integers(dense(batch.column("vector"), width), scale)
            norms, angles = angles_to(codes, references)
            home = angles.argmin(1)
            ring = (angles.min(1)[:, None] > edges[home]).sum(1)
            binary = lambda m: pa.array([row.tobytes() for row in m], pa.binary())
            columns = [batch.column("key"), batch.column("label"), binary(codes.astype("<i4")), pa.array(norms), binary(angles.astype("<f4")), pa.array((home * MAX_RINGS + ring).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "label", "codes", "norm", "angles", "cell"])

    return vectors.mapInArrow(store, STORED)


def to_integers(vectors: np.ndarray, scale: float) -> np.ndarray:
    return np.clip(np.floor(scale * vectors), -LARGEST, LARGEST)


SUMMARY = "cell int, size long, low binary, high binary, least double, most double"


def _cell_summaries(stored: DataFrame) -> dict[str, np.ndarray]:
    """Each cell's size and ranges of angles and norms. Their number has a fixed bound."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: dict[int, tuple] = {}
        for batch in batches:
            angles = np.frombuffer(b"".join(batch.column("angles").to_pylist()), "<f4").reshape(len(batch), -1)
            norms, cell = batch.column("norm").to_numpy(), batch.column("cell").to_numpy()
            for c in np.unique(cell).tolist():
                at = cell == c
                new = at.sum(), angles[at].min(0), angles[at].max(0), norms[at].min(), norms[at].max()
                cells[c] = merged(cells[c], new) if c in cells else new
        rows = [(c, int(n), low.tobytes(), high.tobytes(), float(least), float(most)) for c, (n, low, high, least, most) in cells.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)

    def merged(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], np.minimum(a[1], b[1]), np.maximum(a[2], b[2]), min(a[3], b[3]), max(a[4], b[4])

    names = ["cell", "size", "low", "high", "least", "most"]
    schema = pa.schema(list(zip(names, [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.float64(), pa.float64()], strict=True)))

    def add(table: pa.Table) -> pa.Table:
        parts = [(r["size"], np.frombuffer(r["low"], "<f4"), np.frombuffer(r["high"], "<f4"), r["least"], r["most"]) for r in table.to_pylist()]
        total = parts[0]
        for p in parts[1:]:
            total = merged(total, p)
        row = (table.column("cell")[0].as_py(), total[0], total[1].tobytes(), total[2].tobytes(), total[3], total[4])
        return pa.Table.from_pylist([dict(zip(names, row, strict=True))], schema)

    rows = stored.select("norm", "angles", "cell").mapInArrow(summarize, SUMMARY).groupBy("cell").applyInArrow(add, SUMMARY).collect()
    rows.sort(key=lambda r: r["cell"])
    out = {c: np.array([r[c] for r in rows]) for c in ("cell", "size", "least", "most")}
    return out | {c: np.array([np.frombuffer(r[c], "<f4") for r in rows], float) for c in ("low", "high")}


ASKING = f"{STORED}, low array<long>, high array<long>, positives array<long>, positive_scores array<long>"


def _windows(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The anchors' windows, filled up with windows that hold nothing."""
    lists = [[list(v) for v in table.column(c).to_pylist()] for c in ("low", "high")]
    most = max(map(len, lists[0]), default=0)
    return tuple(np.array([v + [fill] * (most - len(v)) for v in side], np.int64).reshape(len(table), most) for side, fill in zip(lists, (1, 0), strict=True))


def _best(asking: DataFrame, stored: DataFrame, cells: dict[str, np.ndarray], same_label: bool, k: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, key, score): the k best rows in each window."""
    spark = stored.sparkSession

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = _windows(batch)
            anchors = Rows.read(batch)
            lower, upper = score_bounds(anchors.norms, anchors.angles, cells["low"], cells["high"], cells["least"], cells["most"])
            meets = np.zeros(upper.shape, bool)
            for w in range(low.shape[1]):
                meets |= (upper >= low[:, w, None]) & (lower <= high[:, w, None]) & (low[:, w] <= high[:, w])[:, None]
            visits = pa.array([cells["cell"][m].tolist() for m in meets], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, visits], names=[*batch.schema.names, "visits"])

    def compare(queries: pa.Table, block: pa.Table) -> pa.Table:
        out = {c: [] for c in ("anchor_id", "positive_id", "positive_score", "key", "score")}
        if len(queries) and len(block):
            anchors, (low, high) = Rows.read(queries), _windows(queries)
            keys, scores = best_in_windows(anchors, Rows.read(block), low, high, same_label, k)
            positives, positive_scores = queries.column("positives").to_pylist(), queries.column("positive_scores").to_pylist()
            for a, w, i in zip(*np.nonzero(scores != NONE), strict=True):
                found = anchors.keys[a], positives[a][w], positive_scores[a][w], keys[a, w, i], scores[a, w, i]
                for values, value in zip(out.values(), found, strict=True):
                    values.append(value)
        return pa.table({c: pa.array(v, pa.int64()) for c, v in out.items()})

    path = new_work_dir(spark, "cell-visits")
    asking.mapInArrow(route, f"{ASKING}, visits array<int>").write.parquet(path)
    visits = spark.read.parquet(path).withColumn("cell", F.explode("visits")).drop("visits")
    # One row for each cell, and the number of cells has a fixed bound.
    sizes = spark.createDataFrame([(int(c), -(-int(n) // BLOCK_ROWS)) for c, n in zip(cells["cell"], cells["size"], strict=True)], "cell int, blocks int")
    sizes = F.broadcast(visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ANCHORS).cast("int").alias("parts")).join(F.broadcast(sizes), "cell"))
    part = lambda most: F.pmod(F.xxhash64("key"), F.col(most)).cast("int")
    every = lambda most: F.explode(F.sequence(F.lit(0), F.col(most) - 1))
    left = visits.join(sizes, "cell").withColumn("part", part("parts")).withColumn("block", every("blocks")).drop("parts", "blocks")
    right = stored.join(sizes, "cell").withColumn("block", part("blocks")).withColumn("part", every("parts")).drop("parts", "blocks")
    right = right.toDF(*right.columns)
    group = ["cell", "part", "block"]
    found = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(compare, "anchor_id long, positive_id long, positive_score long, key long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95, scale: float = 256.0) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor.

    A component x counts as floor(scale * x), and a score is the inner product of such vectors.
    An anchor's positives are the best other rows of its label; negatives are the best rows of
    other labels that score between `low_percent` and `high_percent` of the positive. Ties go to
    the smaller key. A pair without such rows gives none.

    Rows whose key, label, vector or any component is NULL or not finite take no part. A shorter
    vector counts as if it ended in zeros. Of rows with equal keys, the one with the least label
    and vector counts. Other columns are ignored.
    """
    spark, path = vectors.sparkSession, new_work_dir(vectors.sparkSession, "hard-negatives")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("key").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    total, different, width = rows.agg(F.count("*"), F.count_distinct("key"), F.max(F.size("vector"))).first()
    if different < total:
        rows = rows.groupBy("key").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("key", "row.*")
    width = max(width or 1, 1)

    sample = [(r["key"], r["label"], r["vector"]) for r in rows.select("key", "label", "vector").orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).collect()]
    known = to_integers(dense(pa.array([r[2] for r in sample], pa.list_(pa.float64())), width), scale) if sample else np.zeros((0, width))
    known_keys, known_labels = (np.array([r[i] for r in sample], np.int64) for i in (0, 1))
    references = choose_references(known)
    angles = angles_to(known, references)[1]
    rings = int(np.clip(total // (CELL_ROWS * len(references)), 1, MAX_RINGS))
    home, nearest = angles.argmin(1), angles.min(1)
    cuts = np.linspace(0, 1, rings + 1)[1:-1]
    edges = np.array([np.quantile(nearest[home == r], cuts) if (home == r).any() else np.zeros(len(cuts)) for r in range(len(references))]).reshape(len(references), len(cuts))
    _stored(rows.select("key", "label", "vector"), width, scale, references, edges).write.parquet(f"{path}/rows")
    rows.where("asks").select("key").write.parquet(f"{path}/anchors")
    stored = spark.read.parquet(f"{path}/rows")
    asking = stored.join(spark.read.parquet(f"{path}/anchors"), "key", "left_semi")
    cells = _cell_summaries(stored)

    def first_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From the least score that a positive can have: enough rows of the sample reach it."""
        for batch in batches:
            own = Rows.read(batch)
            scores = products(own.codes, known.astype(np.int64))
            scores[(own.labels[:, None] != known_labels) | (own.keys[:, None] == known_keys)] = NONE
            least = np.partition(scores, -positives, axis=1)[:, -positives] if len(known) >= positives else np.full(len(own), NONE)
            lists = [pa.array(v, pa.list_(pa.int64())) for v in ([[v] for v in (least + (least == NONE)).tolist()], [[2**62]] * len(own), [[0]] * len(own), [[0]] * len(own))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names=[*batch.schema.names, "low", "high", "positives", "positive_scores"])

    _best(asking.mapInArrow(first_windows, ASKING), stored, cells, True, positives).write.parquet(f"{path}/positives")
    found = spark.read.parquet(f"{path}/positives").select("anchor_id", F.struct(F.col("key").alias("id"), "score").alias("positive"))
    listed = found.groupBy(F.col("anchor_id").alias("key")).agg(F.sort_array(F.collect_list("positive")).alias("found"))
    windows = listed.select(
        "key",
        F.transform("found", lambda p: -_floor_percent(-low_percent * p["score"])).alias("low"),
        F.transform("found", lambda p: _floor_percent(high_percent * p["score"])).alias("high"),
        F.col("found.id").alias("positives"),
        F.col("found.score").alias("positive_scores"),
    )
    mined = _best(asking.join(windows, "key"), stored, cells, False, negatives)
    return mined.select("anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _floor_percent(n: Column) -> Column:
    """n / 100 for a whole number, rounded down."""
    return F.call_function("div", n - F.pmod(n, F.lit(100)), F.lit(100))
