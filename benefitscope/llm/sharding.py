"""Places rows on shards through a permutation-filled lookup table.

Each shard has a preference order over the slots of a prime-sized table. The shards take turns,
each claiming its next free slot, until the table is full. A row's key hashes to a slot, whose
shard receives the row. All shards get nearly equal parts, and when a shard comes or goes, few
rows of the others move.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitscope.llm.words import free_name, others

#: A prime. The table's size, and so that of the broadcast, doesn't depend on the data.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The index of the shard that holds each slot.

    `slots` must be a prime above the number of shards: then every step size visits all slots.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct, and at least one")
    if slots <= len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime above the number of shards")
    digests = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    steps = [int.from_bytes(d[8:], "big") % (slots - 1) + 1 for d in digests]
    table = np.full(slots, -1, np.int32)
    left = slots
    while left:
        for i, step in enumerate(steps):
            while table[at[i]] >= 0:
                at[i] = (at[i] + step) % slots
            table[at[i]] = i
            left -= 1
            if not left:
                break
    return table


def place(rows: DataFrame, shards: list[str], keys: list[str], slots: int = SLOTS) -> DataFrame:
    """Adds `shard`, the name of the shard that each row belongs to, by its key columns.

    Rows with equal keys share a shard; NULL is a key like others. To split a hot key, add a
    column that tells its rows apart. A column `shard` of the input is replaced. The broadcast
    table has `slots` rows.
    """
    spark, at, name = rows.sparkSession, free_name("placed_slot", rows.columns), free_name("placed_shard", rows.columns)
    table = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(lookup_table(shards, slots).tolist())], f"{at} int, {name} string")
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    placed = rows.join(F.broadcast(table), slot == F.col(at), "left")
    return placed.select(*others(rows.columns, ["shard"]), F.col(name).alias("shard"))


def write_shards(rows: DataFrame, path: str, shards: list[str], keys: list[str], slots: int = SLOTS, files_per_shard: int = 1) -> None:
    """Writes the rows below a new folder, one subfolder per shard with a few files each."""
    placed = place(rows, shards, keys, slots)
    part = F.pmod(F.xxhash64(*keys, F.lit("file")), F.lit(files_per_shard))
    placed.repartition("shard", part).write.partitionBy("shard").parquet(path)
