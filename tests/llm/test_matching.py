"""Spelling variants, test passages and hard negatives against brute force.

All words, texts and vectors here are made up for the tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from benefitscope.llm import decision_list, decontamination, hard_negatives, spelling_variants

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("letters, lengths", [("ab", (1, 9)), ("abcé", (4, 9)), ("a", (1, 7)), ("abcdefghij", (6, 7))])
def test_index_finds_all_words_one_error_apart(letters, lengths):
    rng = random.Random(3)
    words = sorted({"".join(rng.choices(letters, k=rng.randint(*lengths))) for _ in range(400)})
    asking = [*words[::2], "zzz"]
    assert spelling_variants.near_words(asking, words) == [(a, b) for a in sorted(asking) for b in words if is_near(a, b)]


def test_variants_lead_to_their_root(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "SHARD_CHARS", 12)  # splits each length into several shards
    counts = {"gardening": 200, "gardning": 30, "gardnin": 5, "planting": 9, "plantimg": 5, "rare": 90, "flower": 5, "flowxr": 4}
    words = [w for w, n in counts.items() for _ in range(n)]
    random.Random(1).shuffle(words)
    texts = [" ".join(words[i : i + 7]).title() for i in range(0, len(words), 7)] + [None, "", "é", "q" * 50_000]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word long")
    got = {r.word: tuple(r)[1:] for r in spelling_variants.spelling_variants(docs).collect()}
    assert got == {
        "gardening": (None, "gardening", 200, 1, None),
        "gardning": ("gardening", "gardening", 30, 2, 200),
        "gardnin": ("gardning", "gardening", 5, 1, 30),
        "planting": (None, "planting", 9, 1, None),
        "plantimg": (None, "plantimg", 5, 1, None),
        "flower": (None, "flower", 5, 0, None),
    }
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def test_items(spark):
    rng = random.Random(8)
    long = [" ".join(f"q{rng.randrange(60)}" for _ in range(n)) for n in (10, 14, 30)]
    items = [*enumerate(long), (7, "Only three words"), (8, None), (9, " ,.! "), (10, long[0]), (None, "no id here"), (11, "ünïcode!")]
    return spark.createDataFrame(items, "item_id long, text string")


def test_passages_match_brute_force(spark, test_items, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_WINDOWS", 10)  # looks the windows up in several parts
    items = [tuple(r) for r in test_items.collect()]
    rng = random.Random(4)
    filler = lambda n: [f"f{rng.randrange(900)}" for _ in range(n)]
    texts = [None, "", "...", "only", "x only THREE-words, only three words", "no id here", "Ünïcode ünïcode", " ".join(filler(9000))]
    for _, item in items:
        passage = (item or "").upper().replace(" ", ",\n")
        texts += [" ".join(filler(5)) + " - " + passage + "! " + " ".join(filler(3)), " ".join(passage.split("\n")[:9]), passage + " " + passage]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(4, texts[4]), (None, texts[4])], "doc_id long, text string")
    windows = {}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for key, item in items:
        words = WORD.findall((item or "").translate(lower))
        width = min(10, len(words))
        for i in range(len(words) - width + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + width]), set()).add(key)
    got = decontamination.find_passages(docs, test_items).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        words = WORD.findall((texts[4 if r.doc_id is None else r.doc_id] or "").translate(lower))
        hit, found = set(), set()
        for i in range(len(words)):
            for window, keys in windows.items():
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= keys
        spans = [w for s in r.spans for w in range(s.start, s.end)]
        assert (r.n_words, spans, r["items"]) == (len(words), sorted(hit), sorted(str(k) for k in found if k is not None))


def test_passages_are_removed(spark, test_items):
    passage = test_items.first().text
    texts = [f"Keep this, and this. {passage}! And all of this too, and a bit more of it.", f"Answer: {passage}", "clean,  text", None, ""]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = {r.doc_id: (r.text, r.row) for r in decontamination.decontaminate(docs, test_items).collect()}
    assert got == {0: ("Keep this, and this. And all of this too, and a bit more of it.", "own"), 2: ("clean,  text", "own"), 3: (None, "own"), 4: ("", "own")}
    assert decontamination.decontaminate(docs, test_items.limit(0)).count() == 5
    assert decontamination.find_passages(docs.limit(0), test_items).count() == 0


def mined(rows, asks):
    """(anchor, positive, rank, negative, scores) by comparing all rows."""
    out = []
    for a, label, v in rows:
        if a % asks:
            continue
        scores = sorted((-int(v @ w), b, other) for b, other, w in rows if b != a)
        for s, p, _ in [x for x in scores if x[2] == label][:5]:
            fits = [x for x in scores if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s][:3]
            out += [(a, p, i, n, -s, -t) for i, (t, n, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 2.0])
def test_negatives_match_brute_force(spark, monkeypatch, spread):
    for name, value in {"TILE_ROWS": 16, "BLOCK_ROWS": 64, "BLOCK_ANCHORS": 8, "CELL_ROWS": 4, "SAMPLE_ROWS": 100}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    vectors = [centres[i % 6] * rng.uniform(0.5, 2) + spread * rng.normal(size=8) for i in range(600)]
    vectors[100:250] = [vectors[100]] * 150  # a quarter of the rows are copies
    vectors[300] = np.zeros(8)
    rows = [(i, i % 4, [float(x) for x in v], "own") for i, v in enumerate(vectors)]
    odd = [(1000, None, [1.0] * 8, ""), (1020, 1, None, ""), (1040, 1, [1.0, None], ""), (1060, 1, [float("nan")] * 8, ""), (None, 1, [1.0] * 8, ""), (1080, 2, [0.5, 0.5], ""), rows[40], rows[41]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, cell string")
    got = hard_negatives.mine(table, F.col("vec_id") % 20 == 0)
    exact = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v, _ in [*rows, (1080, 2, [0.5, 0.5, *[0.0] * 6], "")]]
    assert sorted(map(tuple, got.collect())) == mined(exact, 20)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_bounds_hold_and_rule_rows_out():
    rng = np.random.default_rng(2)
    rows = rng.integers(-300, 300, (500, 12)) + 600 * np.eye(12)[rng.integers(0, 12, 500)].astype(int)
    references = hard_negatives.choose_references(rows.astype(float), 12)
    norms, angles = hard_negatives.angles_to(rows.astype(float), references)
    angles = angles.astype("<f4").astype(float)
    lower, upper = hard_negatives.score_bounds(norms, angles, angles, angles, norms, norms)
    scores = rows @ rows.T
    assert (lower <= scores).all() and (scores <= upper).all()
    assert (upper < np.quantile(scores, 0.99)).mean() > 0.3


def test_rules_are_learned_with_any_seed():
    rng = np.random.default_rng(1)
    x = {"length": rng.normal(size=400), "noise": rng.normal(size=400)}
    bad = (x["length"] > 1.2) ^ (rng.random(400) < 0.02)
    learned = [decision_list.learn(x, bad, seed=s) for s in range(10)]
    assert all(learned) and Counter(rules[0][0].measure for rules in learned) == {"length": 10}
