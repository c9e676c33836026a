"""Words and word shingles of texts: Spark expressions, and numpy code for tasks.

A word is a maximal run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"

#: Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_list(text: Column) -> Column:
    """The words of a text in order; no words for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP, -1), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive UTF-8 texts of about `limit` bytes together, with the index of the first."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, [t or b"" for t in texts.slice(start, stop - start).cast(pa.binary()).to_pylist()]
        start = stop


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hashes' base, and of its inverse modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class ShingleHasher:
    """Hashes the word shingles of many texts at once.

    A word's hash is a polynomial in its bytes (A-Z lower-cased), taken from running sums over
    all bytes of the slice; a shingle's hash combines those of its words. Equal shingles have
    equal hashes in every task; unequal ones collide with a chance of about 2**-64.
    """

    def __init__(self, width: int = 5) -> None:
        self.width = width
        self.up = self.down = np.ones(0, np.uint64)

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        """For each text, the sorted distinct hashes of its shingles.

        A text with fewer words than a shingle has one shingle, all its words; one without
        words has none.
        """
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        if len(self.up) < len(data):
            self.up, self.down = powers(len(data))
        space = _SPACE[data]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[_LOWER[data]] * self.up[: len(data)], out=sums[1:])
        words = mix((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
        bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
        first = np.searchsorted(starts, bounds)
        k = self.width
        joined = np.zeros(max(0, len(words) - k + 1), np.uint64)
        for i in range(k):
            joined = mix(joined + words[i : len(words) - k + 1 + i]) if len(joined) else joined
        out = []
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= k:
                out.append(np.unique(joined[a : b - k + 1]))
            elif b > a:
                one = np.zeros(1, np.uint64)
                for w in words[a:b]:
                    one = mix(one + w)
                out.append(mix(one + np.uint64(b - a)))
            else:
                out.append(np.zeros(0, np.uint64))
        return out


def free_name(name: str, columns: list[str]) -> str:
    """A column name like `name` that none of the columns has, whatever their case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def others(columns: list[str], replaced: Sequence[str], needed: Sequence[str] = ()) -> list[str]:
    """The columns that no replaced one has the name of, whatever its case; needed ones stay."""
    names = {r.lower() for r in replaced}
    return [c for c in columns if c in needed or c.lower() not in names]


def let(value: Column, use) -> Column:
    """`use(value)`, with the value computed once however often `use` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, zero: Column, add, block: int = 64) -> Column:
    """For each value of an array, what `add` makes of `zero` and all values before it.

    Spark copies what `aggregate` holds at every step, so an array that grows there takes time with
    the square of its length. Here single values are held, and blocks keep the walks short.
    """
    last = F.floor((F.size(values) - 1) / block).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.slice(values, i * block + 1, F.lit(block)))

    def walk(b: Column) -> Column:
        totals = F.transform(b, lambda own: F.aggregate(own, zero, add))
        return let(totals, lambda t: F.flatten(F.transform(b, lambda own, i: let(F.aggregate(F.slice(t, F.lit(1), i), zero, add), lambda before: F.transform(own, lambda _, j: F.aggregate(F.slice(own, F.lit(1), j), before, add))))))

    return let(blocks, walk)
