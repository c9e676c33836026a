"""Sampled SentencePiece segmentations that depend only on the row's key, and lossless decoding.

A text's segmentations form a lattice. A forward pass sums the weights of all paths to each
position; walking backward, each piece is drawn by its share of that sum, so whole
segmentations are drawn by their probability. A lattice falls apart at spaces and line breaks,
where pieces of the vocabulary begin or end, and equal parts share their forward pass.

The vocabulary ranks its pieces. A piece's probability follows Zipf's law by rank, raised to
`sharpness`: higher values prefer few and frequent pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from benefitscope.llm.words import free_name, mix, others, powers, slices

SPACE = "▁"
#: Parts of a text: a run of spaces with what follows it, or a line break.
#: Longer ones are cut, which keeps the products of a lattice within range.
PART = re.compile(r" {0,8}[^ \n]{1,32}| {1,40}|\n")
#: Lattice edges kept between blocks of text; beyond that the cache starts anew.
MAX_EDGES = 2_000_000
#: Characters whose parts are segmented at once, which bounds a task's memory.
BLOCK_CHARS = 1 << 16
#: Characters whose lattices are built at once.
BUILD_CHARS = 1 << 15


def blocks(texts: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """The parts of all texts, in blocks of about BLOCK_CHARS characters.

    With each part come the number of its text and its place among that text's parts.
    """
    parts, owners, places, size = [], [], [], 0
    for owner, text in enumerate(texts):
        text, at, place = " " + text if text else "", 0, 0
        while at < len(text):
            found = PART.findall(text, at, at + BLOCK_CHARS)
            if at + BLOCK_CHARS < len(text):
                found.pop()  # the block's end may have cut it short
            taken = sum(map(len, found))
            parts += found
            owners.append(np.full(len(found), owner))
            places.append(np.arange(place, place + len(found)))
            at, place, size = at + taken, place + len(found), size + taken
            if size >= BLOCK_CHARS:
                yield parts, np.concatenate(owners), np.concatenate(places)
                parts, owners, places, size = [], [], [], 0
    if parts:
        yield parts, np.concatenate(owners), np.concatenate(places)


class PieceSampler:
    """Encodes and decodes with the vocabulary of a SentencePiece model file."""

    def __init__(self, model: str, sharpness: float = 1.0) -> None:
        p = sentencepiece.SentencePieceProcessor(model_file=model)
        ids = range(p.get_piece_size())
        normal = [i for i in ids if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
        text = {i: p.id_to_piece(i).replace(SPACE, " ") for i in normal}
        self.bytes = {int(p.id_to_piece(i)[3:-1], 16): i for i in ids if p.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the vocabulary has no pieces for single bytes")
        self.spelled = [b""] * len(ids)
        for i, t in text.items():
            self.spelled[i] = t.encode()
        for b, i in self.bytes.items():
            self.spelled[i] = bytes([b])
        ranked = sorted(normal, key=lambda i: (-p.get_score(i), i))
        # Pieces with a line break or with a space inside would cross the parts of a text.
        chance = {i: 1 / (rank + 10) ** sharpness / 10 for rank, i in enumerate(ranked) if PART.fullmatch(text[i])}
        self.longest = max((len(text[i]) for i in chance), default=1)
        self.up, self.down = powers(BUILD_CHARS + 64)
        hashes = np.array([self.hash_all(text[i])[-1] for i in chance], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids, self.chances = hashes[order], np.array(list(chance), np.int32)[order], np.array(list(chance.values()))[order]
        self.filled = np.zeros(1 << 22, bool)
        self.filled[self.hashes >> np.uint64(42)] = True
        self.rare = 1e-6
        self.n_ids = len(ids)
        room = MAX_EDGES + BLOCK_CHARS * 4 * self.longest
        self.limit, self.before, self.edge, self.first = np.empty(room), np.empty(room, np.int32), np.empty(room, np.int32), np.empty(room, np.int32)
        self.forget()

    def hash_all(self, text: str) -> np.ndarray:
        """Hashes of all beginnings of a text; their differences give those of its parts."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        return np.append(np.uint64(0), np.cumsum(mix(codes + np.uint64(1)) * self.up[: len(codes)]))

    def forget(self) -> None:
        """Empties the cache. State 0 is the end of every backward walk."""
        self.ends: dict[str, int] = {}
        self.n_states = self.n_edges = 1
        self.limit[0], self.before[0], self.edge[0], self.first[0] = 1, 0, 0, 0

    def add_lattices(self, parts: list[str]) -> None:
        """Adds a state for each character, with an edge for each piece that ends there.

        An edge holds the running share of the forward sum, longest pieces first. A character
        that the vocabulary lacks is an edge of its own, numbered beyond the ids, and becomes
        its bytes.
        """
        joined = "".join(parts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int32)
        sums, n, width = self.hash_all(joined), len(codes), self.longest
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(lengths)
        place = np.arange(n) - np.repeat(ends - lengths, lengths)
        edges = []
        for k in range(1, min(width, n) + 1):
            last = np.flatnonzero(place[k - 1 :] >= k - 1) + k - 1
            found = (sums[last + 1] - sums[last + 1 - k]) * self.down[last + 1 - k]
            maybe = self.filled[found >> np.uint64(42)]
            last, found = last[maybe], found[maybe]
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            known = self.hashes[at] == found
            edges.append((last[known], np.full(known.sum(), k), self.chances[at[known]], self.ids[at[known]]))
        alone = np.ones(n, bool)
        alone[edges[0][0]] = False
        alone = np.flatnonzero(alone)
        edges.append((alone, np.ones(len(alone), np.int64), np.full(len(alone), self.rare), self.n_ids + codes[alone]))
        char, length, weight, piece = (np.concatenate(e) for e in zip(*edges, strict=True))
        order = np.argsort((place[char] * n + char) * 64 + width - length)
        char, length, weight, piece = char[order], length[order], weight[order], piece[order]

        # Forward sums, for all characters at the same place of their parts at once.
        first = np.flatnonzero(np.diff(char, prepend=-1))
        owner, many = char[first], np.diff(first, append=len(char))
        total = np.zeros(n)
        bounds = np.searchsorted(place[owner], np.arange(int(place.max(initial=0)) + 2))
        for p, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            own = slice(first[a], first[b] if b < len(first) else len(char))
            weight[own] *= np.where(length[own] > p, 1.0, total[char[own] - length[own]])
            total[owner[a:b]] = np.add.reduceat(weight[own], first[a:b] - first[a])
        for rank in range(1, int(many.max(initial=1))):
            at = first[many > rank] + rank
            weight[at] += weight[at - 1]
        weight /= total[char]
        weight[first + many - 1] = 2.0  # above every draw

        base, room = self.n_states, slice(self.n_edges, self.n_edges + len(char))
        self.first[base + owner] = self.n_edges + first
        self.limit[room], self.edge[room] = weight, piece
        self.before[room] = np.where(place[char] + 1 == length, 0, base + char - length)
        self.n_states, self.n_edges = base + n, room.stop
        self.ends.update(zip(parts, (base + ends - 1).tolist(), strict=True))

    def add_missing(self, parts: list[str]) -> None:
        """Adds the lattices of all parts that the cache lacks, emptying it first if it is full."""
        if self.n_edges > MAX_EDGES:
            self.forget()
        fresh, size = [], 0
        for part in set(parts) - self.ends.keys():
            fresh.append(part)
            size += len(part)
            if size >= BUILD_CHARS:
                self.add_lattices(fresh)
                fresh, size = [], 0
        if fresh:
            self.add_lattices(fresh)

    def encode(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin and end."""
        ids, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for parts, owners, places in blocks(texts):
            seed = mix(seeds.astype(np.uint64)[owners] + mix(places.astype(np.uint64)))
            drawn, bounds = self.draw(parts, seed)
            np.add.at(sizes, owners, np.diff(bounds))
            ids.append(drawn)
        return np.concatenate(ids), np.append(0, np.cumsum(sizes))

    def draw(self, parts: list[str], seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a segmentation of each part, and where each part's ids begin and end."""
        self.add_missing(parts)
        state = np.fromiter(map(self.ends.__getitem__, parts), np.int64, len(parts))
        alive, drawn, length = np.arange(len(parts)), [], np.zeros(len(parts), np.int64)
        while len(alive):
            seed = mix(seed + np.uint64(0x632BE59BD9B4E019))
            chance = (seed >> np.uint64(11)).astype(np.float64) / 2**53
            at = self.first[state]
            short = np.flatnonzero(chance >= self.limit[at])
            while len(short):
                at[short] += 1
                short = short[chance[short] >= self.limit[at[short]]]
            drawn.append((alive, self.edge[at]))
            length[alive] += 1
            state = self.before[at]
            on = state > 0
            alive, seed, state = alive[on], seed[on], state[on]
        ends = np.cumsum(length)
        ids = np.zeros(ends[-1] if len(ends) else 0, np.int32)
        for step, (which, piece) in enumerate(drawn, 1):
            ids[ends[which] - step] = piece
        return self.spell_out(ids, np.append(0, ends))

    def spell_out(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replaces characters that the vocabulary lacks by their bytes."""
        unknown = np.flatnonzero(ids >= self.n_ids)
        if not len(unknown):
            return ids, bounds
        raw = [chr(c).encode("utf-8", "surrogatepass") for c in (ids[unknown] - self.n_ids).tolist()]
        times = np.ones(len(ids), np.int64)
        times[unknown] = [len(r) for r in raw]
        starts = np.append(0, np.cumsum(times))
        out = np.repeat(ids, times)
        where = np.repeat(starts[unknown] - np.append(0, np.cumsum(times[unknown]))[:-1], times[unknown]) + np.arange(times[unknown].sum())
        out[where] = [self.bytes[b] for r in raw for b in r]
        return out, starts[bounds]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids were made from."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


def tokenize(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", seed: int = 1, sharpness: float = 1.0, check: bool = True) -> DataFrame:
    """Adds `piece_ids`, `n_pieces` and, with `check`, `restored` to each row.

    `restored` tells whether the ids decode to exactly the given text. Equal keys, texts and
    seeds give equal ids on every run and in every partition. An empty text has no pieces; a
    NULL one has NULL ids, 0 pieces, and counts as restored. Columns of the same names are
    replaced. `model` is a path that every executor can open.
    """
    own = ("piece_ids", "n_pieces", "restored")
    kept = others(docs.columns, own, [text, key])
    body, seeded = free_name("piece_text", kept), free_name("piece_seed", kept)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = PieceSampler(model, sharpness)
        for batch in batches:
            column = batch.column(body)
            for start, raw in slices(column):
                rows = batch.slice(start, len(raw))
                texts = [r.decode("utf-8", "surrogatepass") for r in raw]
                ids, bounds = sampler.encode(texts, rows.column(seeded).to_numpy().view(np.uint64))
                null = rows.column(body).is_null()
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()), mask=null)
                columns = [lists, pa.array(np.diff(bounds), pa.int32())]
                if check:
                    columns.append(pa.array([sampler.decode(ids[a:b]) == t for t, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True)]))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in range(len(kept))), *columns], names=[*kept, *own[: len(columns)]])

    read = docs.select(*kept, F.col(text).cast("string").alias(body), F.xxhash64(F.col(key), F.lit(seed)).alias(seeded))
    added = [StructField("piece_ids", ArrayType(IntegerType())), StructField("n_pieces", IntegerType()), StructField("restored", BooleanType())]
    return read.mapInArrow(sample, StructType([*docs.select(*kept).schema, *added[: 3 if check else 2]]))
