"""Scores documents for toxicity categories with a chain of linear classifiers.

The categories are predicted in order. Each model sees which word beginnings of a small
vocabulary a text has, which of them are frequent in it, and the probabilities of the categories
before it. In training these are out-of-fold
predictions, so that later models learn from probabilities as good as those they get later.

Training uses a bounded sample of labelled rows; scoring covers every text as a whole.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitscope.llm.words import ShingleHasher, free_name, mix, others, slices
from benefitscope.session import new_work_dir

#: Labelled rows that a chain is fitted on, and terms that its models know.
SAMPLE_ROWS, VOCABULARY = 8_000, 160
#: Lengths of word beginnings; shorter words are terms as a whole. They match inflected forms.
STEMS = (4, 5, 6)
#: Share of a text's words from which on a term is frequent. A mark tells frequent terms.
FREQUENT, MARK = 0.01, "+"
#: Shingle hashes in so many orders tell near copies in the sample.
LOOKS = 3
EDGES = ".,;:!?()\"'"
FOLDS = 5


def terms(text: str | None, known: frozenset[str] | None = None) -> set[str]:
    """The distinct word beginnings of a text, lower-cased and without leading punctuation.

    Frequent ones occur twice at least, and come a second time with MARK. With `known`, other
    beginnings are left out.
    """
    words = Counter((text or "").lower().split())
    counts: dict[str, int] = defaultdict(int)
    for word, n in words.items():
        word = word.strip(EDGES)
        for stem in {word[:k] for k in STEMS}:
            if stem and (known is None or stem in known):
                counts[stem] += n
    often = max(2, FREQUENT * words.total())
    return counts.keys() | {t + MARK for t, n in counts.items() if n >= often}


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.3, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = predict(x[:, :-1], w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


@dataclass(frozen=True)
class Chain:
    """Fitted models in the order of their categories, over the same words."""

    categories: list[str]
    words: list[str]
    weights: list[np.ndarray]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        for w in self.weights:
            x = np.hstack([x, predict(x, w)[:, None]])
        return x[:, len(self.words) :]


def fit_chain(x: np.ndarray, labels: np.ndarray, categories: list[str], words: list[str], seed: int = 11) -> Chain:
    """Fits a model per category on 0/1 word columns and the earlier categories' probabilities."""
    fold = np.random.Generator(np.random.PCG64(seed)).permutation(len(x)) % FOLDS
    weights = []
    for c in range(len(categories)):
        y = labels[:, c].astype(np.float64)
        held_out = np.zeros(len(x))
        for f in range(FOLDS):
            if (fold == f).any():
                held_out[fold == f] = predict(x[fold == f], fit_linear(x[fold != f], y[fold != f]))
        weights.append(fit_linear(x, y))
        x = np.hstack([x, held_out[:, None]])
    return Chain(categories, words, weights)


def telling_words(summary: DataFrame, categories: list[str], most: int = VOCABULARY, least_texts: int = 5, least_share: float = 0.005, least_score: float = 30.0) -> list[str]:
    """The words whose presence tells most about any category, by the chi-squared statistic.

    Words in few texts, and those that chance may explain among so many, are left out.
    """
    all_ = summary.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    if not all_["n"]:
        return []
    counts = summary.select(*categories, F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("k"), *(F.sum(c).alias(c) for c in categories))
    scores = []
    for c in categories:
        share = all_[c] / all_["n"]
        spread = F.col("k") * share * (1 - share) * (1 - F.col("k") / all_["n"])
        scores.append(F.coalesce(F.try_divide(F.pow(F.col(c) - F.col("k") * share, F.lit(2)), spread), F.lit(0.0)))
    best = counts.where(F.col("k") >= max(least_texts, least_share * all_["n"])).withColumn("score", F.greatest(*scores, F.lit(0.0)))
    best = best.where(F.col("score") >= least_score).orderBy(F.desc("score"), "word").limit(most)
    return sorted(r["word"] for r in best.select("word").collect())


def train(docs: DataFrame, labels: DataFrame, categories: list[str], key: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> Chain:
    """Fits a chain on at most `sample_rows` labelled rows, the same on every run.

    Rows with a NULL key or label are left out. Copies and near copies, which share a least
    shingle hash, count once, so that no text is learned by heart. The driver receives the
    vocabulary, and which of its words each sampled text has.
    """
    usable = labels.select(F.col(key).alias("label_key"), *(F.col(c).cast("int").alias(c) for c in categories)).dropna().dropDuplicates(["label_key"])
    sample = usable.orderBy(F.xxhash64("label_key"), "label_key").limit(sample_rows)

    looks = [f"least_{i}" for i in range(LOOKS)]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher()
        for batch in batches:
            sets = [s for _, raw in slices(batch.column("body")) for s in hasher(raw)]
            firsts = [[int(mix(s ^ np.uint64(i)).min() >> np.uint64(1)) if len(s) else -1 for s in sets] for i in range(LOOKS)]
            words = pa.array([sorted(terms(t)) for t in batch.column("body").to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("label_key"), *(batch.column(c) for c in categories), *(pa.array(f, pa.int64()) for f in firsts), words], names=["label_key", *categories, *looks, "words"])

    joined = docs.select(F.col(key).alias("doc_key"), F.col(text).alias("body")).join(F.broadcast(sample), F.col("doc_key") == F.col("label_key"))
    schema = f"label_key {dict(usable.dtypes)['label_key']}, {''.join(f'{c} int, ' for c in categories)}{''.join(f'{c} long, ' for c in looks)}words array<string>"
    read = joined.select("label_key", *categories, "body").mapInArrow(summarize, schema)
    path = new_work_dir(docs.sparkSession, "labelled-words")
    for look in looks:
        read = read.groupBy(look).agg(F.min_by(F.struct(*read.columns), "label_key").alias("row")).select("row.*")
    read.write.parquet(path)
    summary = docs.sparkSession.read.parquet(path)
    words = telling_words(summary, categories)
    known = F.array_intersect("words", F.array(*map(F.lit, words)).cast("array<string>"))
    rows = sorted(tuple(r) for r in summary.select(*categories, F.array_sort(known)).collect())
    at = {w: i for i, w in enumerate(words)}
    x = np.zeros((len(rows), len(words)), np.float32)
    for i, r in enumerate(rows):
        x[i, [at[w] for w in r[-1]]] = 1
    return fit_chain(x, np.array([r[:-1] for r in rows], np.int64).reshape(len(rows), len(categories)), categories, words)


def score(docs: DataFrame, chain: Chain, text: str = "text", limit: float = 0.5) -> DataFrame:
    """Adds `p_<category>`, and `is_<category>` where it is at least `limit`, to each row.

    NULL and empty texts have no words and get the intercept's probability. Columns of the same
    names are replaced, repeated rows are each scored.
    """
    names = [f"{k}_{c}" for c in chain.categories for k in ("p", "is")]
    at = {w: i for i, w in enumerate(chain.words)}
    known = frozenset(w.removesuffix(MARK) for w in chain.words)

    @F.pandas_udf("array<double>")
    def rate(texts: pd.Series) -> pd.Series:
        x = np.zeros((len(texts), len(at)), np.float32)
        for i, t in enumerate(texts):
            x[i, [at[w] for w in terms(t, known) & at.keys()]] = 1
        return pd.Series(list(chain.probabilities(x)))

    kept, rated_as = others(docs.columns, names, [text]), free_name("chain_p", docs.columns)
    rated = docs.select(*kept, rate(F.col(text)).alias(rated_as))
    p = F.col(rated_as)
    return rated.select(*kept, *(x for i, c in enumerate(chain.categories) for x in (p[i].alias(f"p_{c}"), (p[i] >= limit).alias(f"is_{c}"))))
