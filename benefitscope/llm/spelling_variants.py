"""Groups spelling variants: rare words one character away from a much more frequent word.

The vocabulary is searched through a bidirectional FM-index, which is an index over the
delimited words and one over the reversed words. If two words differ in one place, they agree in
their first or in their second half. So a search matches one half exactly from its outer end and
extends across the other half, allowing one error; the two halves are searched in the two
indexes. A match is an interval of suffix ranks, and each step narrows it.

The vocabulary grows with the texts. It is split by word length into shards of bounded size, and
words visit only the shards that can hold their neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitscope.session import new_work_dir

#: Letters of the Latin alphabet, with those of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Characters of words that one shard holds, and words that search it at a time.
SHARD_CHARS, SEARCH_WORDS = 1_000_000, 20_000


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of all ranges [first, first + size), one range after the other."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def spell(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and where each word begins and ends."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    return codes, np.append(0, np.cumsum([len(w) for w in words], dtype=np.int64))


class SuffixRanks:
    """An FM-index over distinct words in code-point order, each followed by a delimiter.

    Every interval [low, high) holds the ranks of the suffixes that begin with the text matched
    so far. Matching goes from the end of a word to its beginning. Delimiters have the first ranks, in
    the order of the words before them, so a whole word between delimiters has its number, from 1, as rank.
    """

    def __init__(self, words: list[str]) -> None:
        codes, bounds = spell(words)
        self.letters = np.unique(codes)
        text = np.zeros(len(codes) + len(words) + 1, np.int64)
        inside = np.ones(len(text), bool)
        inside[bounds + np.arange(len(bounds))] = False
        text[inside] = np.searchsorted(self.letters, codes) + 1
        # Delimiters are told apart by their place, so that suffixes end at the first one.
        rank = np.where(inside, text + len(words), np.cumsum(~inside) - 1)
        n, step = len(text), 1
        while True:
            after = np.append(rank[step:] + 1, np.zeros(min(step, n), np.int64))[:n]
            pair = np.where(rank <= len(words), rank * (n + len(self.letters) + 2), rank * (n + len(self.letters) + 2) + after)
            order = np.argsort(pair, kind="stable")
            fresh = np.append(0, np.cumsum(np.diff(pair[order]) != 0))
            rank = np.empty(n, np.int64)
            rank[order] = fresh
            if fresh[-1] == n - 1:
                break
            step *= 2
        self.size = n
        self.before = text[order - 1]
        #: The symbol before each suffix with the suffix's rank, sorted: a place in it is a new rank.
        self.steps = np.sort(self.before * n + np.arange(n))

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """Numbers of letters; -1 for those that no word has."""
        at = np.minimum(np.searchsorted(self.letters, codes), max(len(self.letters) - 1, 0))
        return np.where(self.letters[at] == codes, at + 1, -1) if len(self.letters) else np.full(len(codes), -1)

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after matching one more symbol before what is matched."""
        high = np.where(symbol < 0, low, high)
        symbol = np.maximum(symbol, 0) * self.size
        return np.searchsorted(self.steps, symbol + low), np.searchsorted(self.steps, symbol + high)

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval, all letters that can come before it: numbers of intervals, and letters."""
        spans, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        first, last = np.divmod(spans, self.size + 1)
        kinds = len(self.letters) + 1
        found = np.unique(np.repeat(np.arange(len(spans)), last - first) * kinds + self.before[ranges(first, last - first)])
        found = found[found % kinds > 0]
        edges = np.searchsorted(found, np.arange(len(spans) + 1) * kinds)
        many = np.diff(edges)[which]
        return np.repeat(np.arange(len(low)), many), found[ranges(edges[which], many)] % kinds


def one_error_before(index: SuffixRanks, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (number of a word, number of an indexed word) that differ in one place of the first half.

    The second half is matched exactly.
    """
    codes, bounds = spell(words)
    symbols, start, end = index.symbols(codes), bounds[:-1], bounds[1:]
    half = start + (end - start + 1) // 2
    who, at = np.arange(len(words)), end.copy()
    low, high = index.extend(np.zeros(len(words), np.int64), np.full(len(words), index.size), np.zeros(len(words), np.int64))
    erred = [[], [], [], []]  # who, place, low, high after the error

    def keep(on: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
        return tuple(v[on] for v in values)

    while len(who):
        free = at <= half[who]  # here errors are allowed
        f_who, f_at, f_low, f_high = keep(free, who, at, low, high)
        of, letter = index.choices(f_low, f_high)
        new_low, new_high = index.extend(f_low[of], f_high[of], letter)
        inside = f_at > start[f_who]
        own = symbols[np.maximum(f_at - 1, 0)] if len(symbols) else f_at
        replaced = inside[of] & (letter != own[of])
        added = np.ones(len(of), bool)
        for values, parts in zip(erred, (
            (f_who[of][replaced], f_who[of][added], f_who[inside]),
            (f_at[of][replaced] - 1, f_at[of][added], f_at[inside] - 1),
            (new_low[replaced], new_low[added], f_low[inside]),
            (new_high[replaced], new_high[added], f_high[inside]),
        ), strict=True):
            values.extend(parts)
        who, at, low, high = keep(at > start[who], who, at, low, high)
        low, high = index.extend(low, high, symbols[at - 1]) if len(who) else (low, high)
        at = at - 1
        who, at, low, high = keep(low < high, who, at, low, high)

    who, at, low, high = (np.concatenate(e) if e else np.zeros(0, np.int64) for e in erred)
    found = []
    while len(who):
        done = at == start[who]
        rank, last = index.extend(low[done], high[done], np.zeros(done.sum(), np.int64))
        found.append(np.stack([who[done], rank - 1])[:, (rank > 0) & (rank < last)])
        who, at, low, high = keep(~done, who, at, low, high)
        if len(who):
            low, high = index.extend(low, high, symbols[at - 1])
            who, at, low, high = keep(low < high, who, at - 1, low, high)
    pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
    return pairs[0], pairs[1]


def near_words(words: list[str], shard: list[str]) -> list[tuple[str, str]]:
    """All pairs of a word and a word of the shard with exactly one character added, lost or replaced."""
    found = set()
    for turn in (slice(None), slice(None, None, -1)):
        held = sorted({w[turn] for w in shard})
        index = SuffixRanks(held)
        for i in range(0, len(words), SEARCH_WORDS):
            own = [w[turn] for w in words[i : i + SEARCH_WORDS]]
            found.update((own[a][turn], held[b][turn]) for a, b in zip(*map(np.ndarray.tolist, one_error_before(index, own)), strict=True) if own[a] != held[b])
    return sorted(found)


def count_words(docs: DataFrame, text: str = "text", least_chars: int = 6, least_count: int = 5, letters: str = LETTERS) -> DataFrame:
    """(word, n): words of letters, with A-Z as a-z, and how often they occur in all texts."""
    lower = F.translate(F.col(text).cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(letters), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _near_pairs(vocabulary: DataFrame) -> DataFrame:
    """(word, near) for all words of the vocabulary that are one error apart, both ways."""

    def search(asking: pa.Table, shard: pa.Table) -> pa.Table:
        pairs = near_words(asking.column("word").to_pylist(), shard.column("word").to_pylist()) if len(asking) and len(shard) else []
        return pa.table({"word": pa.array([p[0] for p in pairs], pa.string()), "near": pa.array([p[1] for p in pairs], pa.string())})

    words = vocabulary.select("word", F.length("word").alias("length"))
    shards = F.greatest(F.ceil(F.sum("length") / SHARD_CHARS), F.lit(1)).cast("int")
    # One row for each length of a word.
    sizes = words.groupBy("length").agg(shards.alias("shards"))
    part = F.pmod(F.xxhash64("word"), F.col("shards")).cast("int")
    held = words.join(sizes, "length")
    # A word looks for words of its own length and for longer ones; shorter ones find it.
    asking = held.select("word", part.alias("part"), F.explode(F.array("length", F.col("length") + 1)).alias("length")).join(sizes, "length")
    asking = asking.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    parts = held.select("length", part.alias("shard"), "word")
    own_parts = sizes.select("length", F.col("shards").alias("own")).unionByName(sizes.select((F.col("length") + 1).alias("length"), F.col("shards").alias("own"))).groupBy("length").agg(F.max("own").alias("own"))
    parts = parts.join(own_parts, "length").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("own") - 1)))
    group = ["length", "shard", "part"]
    # New names tell the two sides' columns apart, as both come from the same table.
    parts = parts.select(*group, "word").toDF(*group, "word")
    found = asking.select(*group, "word").groupBy(*group).cogroup(parts.groupBy(*group)).applyInArrow(search, "word string, near string")
    back = found.where(F.length("word") < F.length("near")).select(F.col("near").alias("word"), F.col("word").alias("near"))
    return found.unionByName(back)


def spelling_variants(docs: DataFrame, text: str = "text", least_chars: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of at least `least_chars` and `least_count`.

    `n_near` counts the words with exactly one character added, lost or replaced. The most
    frequent of them is the word's `form`, with the first in code-point order among equals, if it
    occurs at least `ratio` times as often; otherwise `form` and `form_n` are NULL. `root` is where
    forms of forms lead, and the word itself without a form. NULL and empty texts have no words;
    repeated rows count each time; other columns are ignored.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "spelling-variants")
    count_words(docs, text, least_chars, least_count).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    near = _near_pairs(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n"))
    found.write.parquet(f"{path}/forms")
    found = spark.read.parquet(f"{path}/forms")

    # Each round doubles the steps taken. Forms are `ratio` times as frequent, so chains are short.
    roots, step, going = found.where("form is not null").select("word", F.col("form").alias("root")), 0, True
    while going:
        roots.write.parquet(f"{path}/roots-{step}")
        roots = spark.read.parquet(f"{path}/roots-{step}")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        going = bool(roots.join(onward, "root", "left_semi").limit(1).count())
        roots, step = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), step + 1
    return found.join(spark.read.parquet(f"{path}/roots-{step - 1}"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
