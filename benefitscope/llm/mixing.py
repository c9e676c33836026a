"""Mixes sources to target weights, in shards that each hold every source's exact share.

Each source's documents are dealt into blocks by a seeded hash. A source's target decides how
many whole passes over its blocks the mix takes and which further blocks it takes once more.
A splitting tree then divides the quotas of blocks among the shards: each node draws its left
half from a multivariate hypergeometric distribution, so quotas stay exact at every level.
Each shard takes the next blocks of every source's permutation and shuffles its rows locally.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitscope.llm.words import others, word_count
from benefitscope.session import new_work_dir

#: Blocks that all sources share equally, and as many again that they share by their rows. They
#: bound the table that is broadcast.
MAX_BLOCKS = 1 << 16
MOST_PASSES = 3


def targets(sizes: list[int], weights: list[float], share: float = 1.0, most: float = MOST_PASSES) -> list[float]:
    """Each source's target: its weight's part of `share` of all sizes, at most `most` sizes.

    What the limit cuts off goes to the other sources by weight, until none is above it.
    Sources of size 0 get 0.
    """
    left, open_ = share * sum(sizes), {i for i, s in enumerate(sizes) if s > 0}
    out = [0.0] * len(sizes)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def block_counts(rows: list[int]) -> list[int]:
    """Blocks of each source, so that small sources and very large ones are both divided finely."""
    equal = max(1, MAX_BLOCKS // max(1, len(rows)))
    return [min(equal + MAX_BLOCKS * n // sum(rows), 4 * n) for n in rows]


def passes(block_sizes: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """How often each block of a source is taken, so that the sizes taken come near the target.

    Whole passes take every block. The rest is drawn in permuted order: a block is taken if it
    fits into what is still missing. Then one more block is taken if that comes nearer.
    """
    total = int(block_sizes.sum())
    if total == 0:
        return np.zeros(len(block_sizes), np.int64)
    whole = min(int(target / total + 1e-12), MOST_PASSES)
    taken = np.full(len(block_sizes), whole, np.int64)
    missing = target - whole * total
    if whole == MOST_PASSES:
        return taken
    for b in rng.permutation(len(block_sizes)):
        if block_sizes[b] <= missing:
            taken[b] += 1
            missing -= block_sizes[b]
    spare = np.flatnonzero(taken == whole)
    if len(spare):
        b = spare[np.argmin(np.abs(block_sizes[spare] - missing))]
        if abs(block_sizes[b] - missing) < missing:
            taken[b] += 1
    return taken


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Quotas of blocks per shard and source. Rows differ in total by at most one block."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    total = int(quotas.sum())
    drawn = rng.multivariate_hypergeometric(quotas, (total * left + shards // 2) // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def assign_shards(taken: list[np.ndarray], shards: int, rng: np.random.Generator) -> list[list[list[int]]]:
    """For each source and block, the shards that receive it, one for each time it is taken.

    Every pass permutes the blocks anew; shards take disjoint runs of that order, as long as
    their quotas.
    """
    quotas = np.array([int(t.sum()) for t in taken], np.int64)
    counts = split_quotas(quotas, shards, rng) if len(quotas) else np.zeros((shards, 0), np.int64)
    out = []
    for s, times in enumerate(taken):
        order = [b for p in range(int(times.max(initial=0))) for b in rng.permutation(np.flatnonzero(times > p))]
        places: list[list[int]] = [[] for _ in times]
        for b, shard in zip(order, np.repeat(np.arange(shards), counts[:, s]), strict=True):
            places[b].append(int(shard))
        out.append(places)
    return out


@dataclass(frozen=True)
class Mix:
    """What the mix takes: one row per source, with the shards of each of its blocks."""

    sources: DataFrame
    shards: int
    source: str
    key: str
    seed: int

    def place(self, rows: DataFrame) -> DataFrame:
        """Adds `mix_source_size`, `mix_target` and `mix_shards`, one entry for each copy taken.

        The sources are broadcast: one row each, and at most twice MAX_BLOCKS blocks (or
        MAX_BLOCKS and one per source), each with at most MOST_PASSES shards.
        """
        block = F.pmod(F.xxhash64(F.col(self.key), F.lit(self.seed)), F.size("mix_places")).cast("int")
        joined = rows.join(F.broadcast(self.sources), F.col(self.source).eqNullSafe(F.col("mix_source")), "left")
        return joined.withColumn("mix_shards", F.get("mix_places", block)).drop("mix_source", "mix_places")


def plan(sized: DataFrame, weights: list[float], key: str, source: str, size: str, share: float = 1.0, shard_size: int = 1 << 22, seed: int = 17) -> Mix:
    """Plans a mix from rows with a key, a source and a size.

    Sources in code-point order, NULL last, take the weights in turn, which repeat. The driver
    receives one total per source and block.
    """
    spark = sized.sparkSession
    rows = sized.groupBy(F.col(source).alias("s")).agg(F.count("*").alias("n")).collect()
    names = sorted(rows, key=lambda r: (r["s"] is None, r["s"] or ""))
    blocks = block_counts([r["n"] for r in names])
    sources = "mix_source string, mix_source_size long, mix_target double, mix_places array<array<int>>"
    empty = spark.createDataFrame([(r["s"], 0, 0.0, [[]] * b) for r, b in zip(names, blocks, strict=True)], sources)
    number = {r["s"]: i for i, r in enumerate(names)}
    block = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.size("mix_places")).cast("int")
    totals = sized.join(F.broadcast(empty), F.col(source).eqNullSafe(F.col("mix_source"))).groupBy("mix_source", block.alias("b")).agg(F.sum(size).alias("w"))
    sizes = [np.zeros(b, np.int64) for b in blocks]
    for r in totals.collect():
        sizes[number[r["mix_source"]]][r["b"]] = r["w"]
    whole = [int(s.sum()) for s in sizes]
    goals = targets(whole, [weights[i % len(weights)] for i in range(len(names))], share)
    rng = np.random.Generator(np.random.PCG64(seed))
    taken = [passes(s, g, rng) for s, g in zip(sizes, goals, strict=True)]
    shards = min(MAX_BLOCKS, max(1, -(-int(share * sum(whole)) // shard_size)))
    places = assign_shards(taken, shards, rng)
    listed = spark.createDataFrame([(r["s"], w, g, p) for r, w, g, p in zip(names, whole, goals, places, strict=True)], sources)
    return Mix(listed, shards, source, key, seed)


def mix(docs: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text", source: str = "source", share: float = 1.0, shard_size: int = 1 << 22, seed: int = 17) -> DataFrame:
    """The mixed documents, one row for each copy taken, with `mix_shard` and shuffled by shard.

    Sizes are words; NULL and empty texts have none and are dealt like others. Documents with
    equal keys and sources go together. An empty input gives an empty mix. A column
    `mix_shard` of the input is replaced, all others are kept. Equal inputs and seeds give
    equal mixes, whatever their partitions.
    """
    chosen = plan(docs.select(key, source, word_count(F.col(text)).alias("mix_size")), weights, key, source, "mix_size", share, shard_size, seed)
    # The input's columns stay together in one, so that none clashes with those of the plan.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("mix_row"), F.col(key).alias("mix_key"), F.col(source).alias("mix_from"))
    taken = replace(chosen, key="mix_key", source="mix_from").place(rows).select("mix_row", "mix_key", F.posexplode("mix_shards").alias("mix_copy", "mix_to"))
    shuffled = taken.repartitionById(chosen.shards, F.col("mix_to")).sortWithinPartitions("mix_to", F.xxhash64("mix_key", "mix_copy", F.lit(seed + 1)), "mix_key")
    return shuffled.select(*(F.col("mix_row")[c].alias(c) for c in others(docs.columns, ["mix_shard"])), F.col("mix_to").alias("mix_shard"))


def taken_words(docs: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """What the mix takes of each document: size, its source's size and target, and words taken.

    Sizes are counted once and kept in the shared work folder.
    """
    path = new_work_dir(docs.sparkSession, "document-sizes")
    docs.select(key, source, word_count(F.col(text)).alias("size")).write.parquet(path)
    sized = docs.sparkSession.read.parquet(path)
    placed = plan(sized, weights, key, source, "size", seed=seed).place(sized)
    return placed.select(
        key,
        "size",
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("size") * F.size("mix_shards")).alias("taken"),
        F.size("mix_shards").alias("copies"),
    )
