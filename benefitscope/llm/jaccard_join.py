"""Links documents whose word shingles have a Jaccard similarity at or above a limit.

The join is exact and works on a matrix of token groups. Documents with equal shingle sets form
a class. Classes are partitioned into groups of similar ones, and each group stores the union
of its classes' signature tokens. A class's overlap with a group's union bounds its overlap with
every member, so only groups that reach the bound are opened, and only then are full sets
compared.

Signature tokens are the rarest shingles of a set. If two sets are similar enough, few tokens
of either are missing from the other, so their signatures share a number of tokens that follows
from their sizes (see `signature_size`). Groups come from the matrix itself: each class is
compared with one class with which it shares most signature tokens. Linked classes form a group,
and a class that its leader isn't similar enough to joins the leader's group all the same. So a
cloud of texts that fall just short of the limit is one group rather than many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitscope.llm.words import ShingleHasher, mix, slices
from benefitscope.operators.components import components
from benefitscope.session import new_work_dir

#: Tokens are counted in 2**BUCKET_BITS buckets, which fixes the size of the table of counts.
BUCKET_BITS, CHUNKS = 20, 64
#: Extra share of a set's tokens in its signature; more of them rule out more groups.
EXTRA = 0.05
#: Class keys that may be broadcast, 8 bytes each; more are joined by a shuffle.
MAX_BROADCAST_KEYS = 1_000_000
#: Sets of a group, and sets compared with them, that one task holds at a time.
BLOCK_SETS = 256


def signature_size(n: np.ndarray | int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens a set of size n puts into its signature, and how many of them are early.

    A set lacks at most n - ceil(n * percent / 100) tokens of a similar one, and at most
    n - ceil(2 * n * percent / (100 + percent)) if the other isn't smaller. In an order common
    to all sets, the early tokens of the smaller set and the signature of the larger one
    overlap, save for those missing: `least_shared` tokens are in both.
    """
    n = np.asarray(n, np.int64)
    more = 1 + (n * EXTRA).astype(np.int64)
    missing, early_missing = n + (-n * percent) // 100, n + (-2 * n * percent) // (100 + percent)
    return np.minimum(n, missing + more), np.minimum(n, early_missing + more)


def least_shared(n: str, other: str | Column) -> Column:
    """The least number of tokens that the signatures of similar sets of these sizes share."""
    return 1 + F.floor(F.least(n, other) * EXTRA)


def class_of(tokens: np.ndarray) -> int:
    """A number that equal sets share; unequal ones do with a chance of about 2**-64."""
    with np.errstate(over="ignore"):
        return int(mix(mix(tokens ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64) + np.uint64(len(tokens))).astype(np.int64))


def _bucket(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _summaries(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """The key, set size and class of each row, and per task how often each bucket occurs."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = ShingleHasher(width), np.zeros(1 << BUCKET_BITS, np.uint32)
        names = ["key", "n_shingles", "class", "chunk", "counts"]
        for batch in batches:
            sizes, classes = [], []
            for _, raw in slices(batch.column("body")):
                sets = hasher(raw)
                sizes += map(len, sets)
                classes += [class_of(s) if len(s) else None for s in sets]
                counts += np.bincount(_bucket(np.concatenate(sets)), minlength=len(counts)).astype(np.uint32)
            nulls = [pa.nulls(len(sizes), t) for t in (pa.int32(), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), *nulls], names=names)
        parts = pa.array([c.astype("<u4").tobytes() for c in np.split(counts, CHUNKS)], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.nulls(CHUNKS, pa.int64()), pa.nulls(CHUNKS, pa.int64()), pa.nulls(CHUNKS, pa.int64()), pa.array(range(CHUNKS), pa.int32()), parts], names=names)

    read = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("body"))
    return read.mapInArrow(summarize, "key long, n_shingles long, class long, chunk int, counts binary")


def _bucket_counts(summaries: DataFrame) -> np.ndarray:
    """How often each bucket's tokens occur over all documents; 4 MB in all."""

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros((1 << BUCKET_BITS) // CHUNKS, np.uint64)
        for b in table.column("counts"):
            total += np.frombuffer(b.as_py(), "<u4")
        capped = np.minimum(total, np.uint64(2**32 - 1)).astype("<u4").tobytes()
        return pa.table({"chunk": table.column("chunk")[:1], "counts": pa.array([capped], pa.binary())})

    # Each task sends one row per chunk. They are added in two steps, each of about the root of their number.
    sent = summaries.where("chunk is not null").select("chunk", "counts")
    salts = int(sent.where("chunk = 0").count() ** 0.5) + 1
    parts = sent.groupBy("chunk", F.pmod(F.xxhash64("counts"), F.lit(salts))).applyInArrow(add, "chunk int, counts binary")
    chunks = parts.groupBy("chunk").applyInArrow(add, "chunk int, counts binary")
    rows = {r["chunk"]: np.frombuffer(r["counts"], "<u4") for r in chunks.collect()}
    return np.concatenate([rows[i] for i in range(CHUNKS)]) if rows else np.zeros(1 << BUCKET_BITS, np.uint32)


def _signatures(docs: DataFrame, text: str, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """(token, class, n, early) for the rarest tokens of each set; copies in one task count once."""
    counts = docs.sparkSession.sparkContext.broadcast(common)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = ShingleHasher(width), set()
        for batch in batches:
            for _, raw in slices(batch.column("body")):
                tokens, classes, counted, sizes, early = [], [], [], [], []
                for s in hasher(raw):
                    if not len(s) or (c := class_of(s)) in seen:
                        continue
                    seen.add(c)
                    size, first = map(int, signature_size(len(s), percent))
                    tokens.append(s[np.argsort(counts.value[_bucket(s)], kind="stable")[:size]])
                    classes.append(c)
                    counted.append(len(s))
                    sizes.append(size)
                    early.append(np.arange(size) < first)
                if tokens:
                    columns = np.concatenate(tokens).astype(np.int64), np.repeat(np.array(classes, np.int64), sizes), np.repeat(np.array(counted, np.int32), sizes), np.concatenate(early)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["token", "class", "n", "early"])

    return docs.select(F.col(text).cast("string").alias("body")).mapInArrow(sign, "token long, class long, n int, early boolean")


def _shared(signatures: DataFrame) -> DataFrame:
    """The signature tokens that several classes have.

    Rows stream through each task in the order of their tokens, so a common token takes no
    memory.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sent = None, False  # the last row, and whether it was passed on
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(columns[0]):
                continue
            if last is not None:
                columns = [np.append(np.array([v], c.dtype), c) for v, c in zip(last, columns, strict=True)]
            token, cls = columns[:2]
            fresh = np.append(True, (token[1:] != token[:-1]) | (cls[1:] != cls[:-1]))
            columns = [c[fresh] for c in columns]
            again = columns[0][1:] == columns[0][:-1]
            several = np.append(False, again) | np.append(again, False)
            last, was_sent = [c[-1] for c in columns], sent
            sent = bool(several[-1]) or (sent and len(several) == 1)
            several[0] &= not was_sent
            if several.any():
                yield pa.RecordBatch.from_arrays([pa.array(c[several]) for c in columns], names=batch.schema.names)

    ordered = signatures.repartition("token").sortWithinPartitions("token", "class")
    return ordered.mapInArrow(runs, signatures.schema)


def _led(shared: DataFrame, percent: int) -> DataFrame:
    """Each class `a` with the leader `b` that it shares most signature tokens with.

    A token's leader is the class with the fewest tokens of its own: an original rather than
    one of its edited copies. `likely` tells whether the two share enough tokens to be similar;
    leaders that share a single token are left out otherwise.
    """
    n = F.col("n")
    size = F.least(n, n + F.floor(-n * percent / 100) + 1 + F.floor(n * EXTRA))
    own = shared.groupBy("class", "n").agg(F.count("*").alias("met")).select("class", (size - F.col("met")).alias("own"))
    ranked = shared.join(own, "class").select("token", "n", F.struct("own", "class", "n").alias("rank"))
    leaders = ranked.groupBy("token").agg(F.min("rank").alias("leader"))
    pairs = ranked.join(leaders, "token").where("rank != leader").groupBy(F.col("rank.class").alias("a"), F.col("leader.class").alias("b"), "n", F.col("leader.n").alias("m")).agg(F.count("*").alias("shared"))
    best = F.max(F.struct((F.col("shared") >= least_shared("n", "m")).alias("likely"), "shared", "b")).alias("best")
    return pairs.groupBy("a").agg(best).where("best.likely or best.shared > 1").select("a", "best.b", "best.likely")


def _sets(docs: DataFrame, key: str, text: str, width: int, keys: DataFrame) -> DataFrame:
    """(class, tokens) of the documents with the given keys, tokens as sorted 64-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(width)
        for batch in batches:
            for _, raw in slices(batch.column("body")):
                sets = [s for s in hasher(raw) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array([class_of(s) for s in sets], pa.int64()), pa.array([s.astype("<u8").tobytes() for s in sets], pa.binary())], names=["class", "tokens"])

    keys = F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys
    chosen = docs.select(F.col(key).cast("long").alias("k"), F.col(text).cast("string").alias("body")).join(keys, F.col("k").eqNullSafe(F.col("first_key")), "left_semi")
    return chosen.select("body").mapInArrow(read, "class long, tokens binary").dropDuplicates(["class"])


def _sets_of(wanted: DataFrame, docs: DataFrame, classes: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """(class, tokens) of the wanted classes, written to the shared work folder."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "shingle-sets")
    wanted.distinct().join(classes, "class").select("first_key").distinct().write.parquet(f"{path}/keys")
    _sets(docs, key, text, width, spark.read.parquet(f"{path}/keys")).write.parquet(f"{path}/sets")
    return spark.read.parquet(f"{path}/sets")


def _verified(pairs: DataFrame, sets_of, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                both = np.concatenate([np.frombuffer(v.as_buffer(), "<u8") for v in (x, y)])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("class")))
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _opened(asking: DataFrame, members: DataFrame, sets_of, percent: int) -> DataFrame:
    """Compares asking classes (class, other) with the members (class, other, label) of opened groups.

    Members with equal labels are linked already. Each task returns only links that join parts
    not yet joined, so their number is at most that of the sets it holds. Groups and those who
    ask them are split into blocks of bounded size, and each task compares one block of each.
    """

    def compare(queries: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if len(queries) and len(block):
            ids, sets = block.column("class").to_numpy(), [np.frombuffer(t.as_buffer(), "<u8") for t in block.column("tokens")]
            part = np.unique(block.column("label").to_numpy(), return_inverse=True)[1]
            sizes = np.array([len(t) for t in sets])
            tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(tokens, kind="stable")
            tokens, owners = tokens[order], owners[order]
            for a, x in zip(queries.column("class").to_pylist(), queries.column("tokens"), strict=True):
                x = np.frombuffer(x.as_buffer(), "<u8")
                first, times = np.searchsorted(tokens, x), np.searchsorted(tokens, x, side="right")
                times -= first
                at = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
                common = np.bincount(owners[at], minlength=len(sets))
                near = np.flatnonzero(100 * common >= percent * (len(x) + sizes - common))
                joined, firsts = np.unique(part[near], return_index=True)
                found += [(a, b) for b in ids[near[firsts]].tolist() if b != a]
                if len(joined) > 1:
                    part[np.isin(part, joined)] = joined[0]
        return pa.table({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})

    sets = sets_of(asking.select("class").unionByName(members.select("class")))
    count = lambda rows, name: rows.groupBy("other").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias(name))
    sizes = count(asking, "parts").join(count(members, "blocks"), "other")
    number = lambda most: F.pmod(F.xxhash64("class"), F.col(most)).cast("int")
    every = lambda most: F.explode(F.sequence(F.lit(0), F.col(most) - 1))
    left = asking.join(sizes, "other").select("other", "class", number("parts").alias("part"), every("blocks").alias("block"))
    right = members.join(sizes, "other").select("other", "class", "label", every("parts").alias("part"), number("blocks").alias("block"))
    keys = ["other", "part", "block"]
    # New names tell the two sides' columns apart, as both come from the same tables.
    left, right = left.join(sets, "class").select(*keys, "class", "tokens"), right.join(sets, "class").select(*keys, "class", "label", "tokens")
    right = right.toDF(*right.columns)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "a long, b long")


def _grouped(shared: DataFrame, pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """(class, label, grp): the component of links so far, and the group, of each class.

    The two differ for a class that isn't linked with its leader but is in the leader's group.
    """
    linked = labels.select(F.col("node").alias("class"), "label")
    led = pairs.select(F.col("a").alias("class"), "b").join(linked.toDF("b", "led_label"), "b", "left").select("class", F.coalesce("led_label", "b").alias("led_by"))
    known = shared.select("class").distinct().join(linked, "class", "left").join(led, "class", "left")
    return known.select("class", F.coalesce("label", "class").alias("label"), F.coalesce("label", "led_by", "class").alias("grp"))


def _left_to_compare(shared: DataFrame, groups: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Classes that may be similar to one of a group and aren't linked with it, and the members.

    Of two classes in different groups, the smaller one asks, with its early tokens. A group is
    opened if its token union holds enough of them. Classes with too few tokens in other groups
    are left out first. Within a group, those who aren't linked with its leader ask, with all
    their tokens.
    """
    spark, path = shared.sparkSession, new_work_dir(shared.sparkSession, "token-groups")
    groups.write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    placed = shared.join(groups, "class")
    both = placed.groupBy("token", "grp").agg(F.count("*").alias("holders")).where("holders > 1").select("token", "grp")
    own = placed.where("grp != label").join(both, ["token", "grp"]).groupBy("class", "grp", "n").agg(F.count("*").alias("shared"))
    own = own.where(F.col("shared") >= least_shared("n", F.ceil(F.col("n") * percent / 100))).select("class", F.col("grp").alias("other"))
    own.write.parquet(f"{path}/own")
    own = spark.read.parquet(f"{path}/own")

    mixed = placed.groupBy("token").agg(F.min("grp").alias("x"), F.max("grp").alias("y")).where("x < y").select("token")
    placed.join(mixed, "token").write.parquet(f"{path}/mixed")
    placed = spark.read.parquet(f"{path}/mixed")
    enough = placed.groupBy("class", "n").agg(F.count_if("early").alias("early_tokens"))
    asks = enough.where(F.col("early_tokens") >= least_shared("n", "n")).select("class")
    asking = placed.where("early").join(asks, "class")
    matrix = placed.groupBy("token", F.col("grp").alias("other")).agg(F.max("n").alias("largest"))
    overlap = asking.join(matrix, "token").where("grp != other and n <= largest").groupBy("class", "other", "n").agg(F.count("*").alias("shared"))
    overlap.where(F.col("shared") >= least_shared("n", "n")).select("class", "other").write.parquet(f"{path}/others")
    others = spark.read.parquet(f"{path}/others")

    member = ["class", F.col("grp").alias("other"), "label"]
    members = placed.select(*member).distinct().join(others.select("other").distinct(), "other", "left_semi")
    members = members.unionByName(groups.select(*member).join(own.select("other").distinct(), "other", "left_semi")).distinct()
    return others.unionByName(own), members


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80, width: int = 5) -> DataFrame:
    """One row per input row: the key, `n_shingles` and `component_id`.

    Two documents are linked when their sets of `width`-word shingles share at least `percent`
    per cent of their union; A-Z count as a-z. A text with fewer words has one shingle, all of
    them. `component_id` is the least key that links reach, the own one included. Texts without
    words, NULL among them, are linked with nothing. Equal texts are linked whatever their
    number; a row without a key takes part, but gives no component its name. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "similar-documents")
    _summaries(docs, key, text, width).write.parquet(f"{path}/documents")
    summaries = spark.read.parquet(f"{path}/documents")
    rows = summaries.where("chunk is null").select("key", "n_shingles", "class")
    classes = rows.where("class is not null").groupBy("class").agg(F.min("key").alias("first_key"))

    _shared(_signatures(docs, text, width, percent, _bucket_counts(summaries))).write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    _led(shared, percent).write.parquet(f"{path}/pairs")
    sets_of = lambda wanted: _sets_of(wanted, docs, classes, key, text, width)
    pairs = spark.read.parquet(f"{path}/pairs")
    _verified(pairs.where("likely").select("a", "b"), sets_of, percent).write.parquet(f"{path}/links/step=1")

    groups = _grouped(shared, pairs, components(spark.read.parquet(f"{path}/links/step=1"), "a", "b"))
    _opened(*_left_to_compare(shared, groups, percent), sets_of, percent).write.parquet(f"{path}/links/step=2")

    labels = components(spark.read.parquet(f"{path}/links").select("a", "b"), "a", "b")
    named = classes.join(labels.withColumnRenamed("node", "class"), "class", "left").select("class", "first_key", F.coalesce("label", "class").alias("label"))
    least = named.groupBy("label").agg(F.min("first_key").alias("component_id"))
    found = named.join(least, "label").select("class", "component_id")
    return rows.join(found, "class", "left").select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
