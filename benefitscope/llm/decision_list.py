"""Quality rules: a decision list learned from labelled statistics of texts.

Statistics are Spark expressions within the row. Sequential covering then learns the list from
a bounded sample of labelled rows: it grows a conjunction of thresholds on two thirds of them,
prunes it on the rest, drops the rows it covers and goes on. The result is an ordered chain of
conditions that Spark evaluates, and that people can read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitscope.llm.words import let, word_list
from benefitscope.session import new_work_dir

SYMBOLS = "[^#*$%&|<>]+"
WINDOW = 8
#: Labelled rows that rules are learned from, and thresholds tried per statistic.
SAMPLE_ROWS, THRESHOLDS = 20_000, 64
#: Candidate rules that may fail in a row before learning ends.
MOST_FAILURES = 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of WINDOW words that the text has twice or more."""

    def covered(starts: Column) -> Column:
        after = F.arrays_zip(starts.alias("a"), F.slice(starts, F.lit(2), F.size(starts)).alias("b"))
        return F.aggregate(after, F.lit(0), lambda n, p: n + F.coalesce(F.least(p["b"] - p["a"], F.lit(WINDOW)), F.lit(WINDOW)))

    def starts(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(x["h"] == F.get(ordered, i)["h"], F.lit(False))
        found = F.transform(ordered, lambda x, i: F.when((same(x, i + 1)) | ((i > 0) & same(x, i - 1)), x["i"]))
        return F.sort_array(F.filter(found, lambda i: i.isNotNull()))

    def count(windows: Column) -> Column:
        numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(let(numbered, starts), covered)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(repeated)

    def windows(codes: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(codes) - WINDOW)
        return F.transform(at, lambda i: F.xxhash64(*(F.get(codes, i + j) for j in range(WINDOW))))

    many = let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), count)
    return F.when(F.size(words) > WINDOW, many).otherwise(F.lit(0))


def statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the counts named in COUNTS, for each row; all 0 for NULL and empty texts."""
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(key, body.alias("body_text"), word_list(body).alias("body_words"))
    lines = F.filter(F.split("body_text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = [
        F.size("body_words"),
        F.length(F.array_join("body_words", "")),
        F.length(F.regexp_replace("body_text", SYMBOLS, "")),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        repeated_words(F.col("body_words")),
    ]
    return split.select(key, *(c.cast("long").alias(n) for c, n in zip(counts, COUNTS, strict=True)))


def measures() -> dict[str, Column]:
    """What conditions compare: the counts, and their ratios per word."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "n_dup_lines": F.col("n_dup_lines").cast("double"),
        "repeat_share": F.col("n_repeat_words") / words,
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    limit: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.measure] > self.limit if self.above else x[self.measure] <= self.limit

    def expression(self) -> Column:
        value = measures()[self.measure]
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.limit:g}"


Rule = list[Condition]


def covers(rule: Rule, x: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(x.values()))), bool)
    for c in rule:
        out &= c.holds(x)
    return out


def grow(x: dict[str, np.ndarray], bad: np.ndarray, most: int = 4) -> Rule:
    """Adds the condition with the largest information gain until only bad rows are left."""
    rule: Rule = []
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (~bad[inside]).any():
        hits, all_ = int(bad[inside].sum()), int(inside.sum())
        best, gain = None, 1e-9
        for name, values in x.items():
            held, is_bad = values[inside], bad[inside]
            order = np.argsort(held, kind="stable")
            limits = np.unique(np.quantile(held, np.linspace(0, 1, THRESHOLDS), method="lower"))[:-1]
            n = np.searchsorted(held[order], limits, side="right")
            p = np.append(0, np.cumsum(is_bad[order]))[n]
            for above, p_, n_ in ((False, p, n), (True, hits - p, all_ - n)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gains = np.where(p_ > 0, p_ * (np.log2(p_ / n_) - np.log2(hits / all_)), 0)
                if len(gains) and gains.max() > gain:
                    best, gain = Condition(name, above, float(limits[gains.argmax()])), float(gains.max())
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(x)
    return rule


def prune(rule: Rule, x: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Drops last conditions as long as that doesn't lower the rule's worth on other rows."""

    def worth(r: Rule) -> float:
        hit = covers(r, x)
        return (2 * bad[hit].mean() - 1) * np.log1p(hit.sum()) if hit.any() else -1.0

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=[])


def learn(x: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, least_rows: int = 5, most: int = 12, seed: int = 5) -> list[Rule]:
    """Rules for bad rows, in order. Each covers rows that are bad with the given precision.

    A rule that fails on the rows it was pruned on is dropped, and the rows are split anew;
    learning ends after `MOST_FAILURES` such rules in a row.
    """
    rules: list[Rule] = []
    failures = 0
    rng = np.random.Generator(np.random.PCG64(seed))
    left = np.ones(len(bad), bool)
    while len(rules) < most and failures < MOST_FAILURES and bad[left].any():
        rows = rng.permutation(np.flatnonzero(left))
        growing, pruning = rows[: len(rows) * 2 // 3], rows[len(rows) * 2 // 3 :]
        pick = lambda at: ({k: v[at] for k, v in x.items()}, bad[at])
        rule = prune(grow(*pick(growing)), *pick(pruning))
        hit = covers(rule, x) & left
        held_out = bad[pruning][covers(rule, pick(pruning)[0])]
        if not rule or hit.sum() < least_rows or not len(held_out) or min(bad[hit].mean(), held_out.mean()) < precision:
            failures += 1
            continue
        failures = 0
        rules.append(rule)
        left &= ~hit
    return rules


def rejected_by(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that covers a row of statistics; NULL if none does."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        both = F.lit(True)
        for c in rule:
            both &= c.expression()
        out = F.when(both, i).otherwise(out)
    return out


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", good: str = "quality", sample_rows: int = SAMPLE_ROWS) -> tuple[DataFrame, list[Rule]]:
    """The statistics of each row with `rule`, the first learned rule that rejects it, and the rules.

    `labels` has 1 in `good` for good texts and 0 for bad ones; NULL labels are left out, as are
    those beyond `sample_rows`, in the order of the keys' hashes. Without labels there are no
    rules. Repeated rows each give theirs; other columns are ignored.
    """
    path = new_work_dir(docs.sparkSession, "text-statistics")
    statistics(docs, key, text).write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    marked = labels.where(F.col(good).isNotNull()).select(F.col(key).alias("label_key"), (F.col(good) == 0).alias("bad")).dropDuplicates(["label_key"])
    sample = F.broadcast(marked.orderBy(F.xxhash64("label_key"), "label_key").limit(sample_rows))
    rows = sorted(map(tuple, counted.join(sample, F.col(key) == F.col("label_key")).select("label_key", "bad", *(m.alias(n) for n, m in measures().items())).collect()))
    rules = []
    if rows:
        columns = list(zip(*rows, strict=True))
        rules = learn({n: np.array(c, float) for n, c in zip(measures(), columns[2:], strict=True)}, np.array(columns[1], bool))
    return counted.withColumn("rule", rejected_by(rules)), rules
