"""Corpus operators against brute force, exact round trips and planted cases.

All texts, credentials, insults and URLs here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from benefitscope.llm import decision_list, jaccard_join, kmeans_tree, mixing, piece_sampling, secret_scan, sharding, toxicity, url_filter, warc_bundles

DOCS = "doc_id long, text string, source string, shard string"
HEX = "0f9c3ab27e5d4186b0a7c2d9e8f13456"
RANDOM = "q7Zt0XbL3vKp9RwY2mNd5HsJ8fGc1TeA4uQi6oPz"


def words(n, seed, vocabulary=4000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def frame(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, "own") for i, t in enumerate(texts)], DOCS)


def test_secret_spans(spark, empty):
    texts = [None, "", f"é password = \"{HEX}\" AKIA{'A1' * 8} x", f"token: abc, secret=token: abcdefgh {RANDOM} end", "0123456789ABCDEF0123456789ABCDEF", "plain/long/path/without/any/digits " * 50]
    texts += [f"note {hashlib.sha256(bytes([i])).hexdigest()[:30].upper()}" for i in range(30)]
    rows = {r.doc_id: r for r in secret_scan.digest(secret_scan.find_secrets(frame(spark, texts))).collect()}
    start = texts[2].index("password")
    key = texts[2].index("AKIA")
    known = f"assign:{start}:{start + 44},hex:{start + 12}:{start + 44},access:{key}:{key + 20}"
    assert rows[2].spans == known and rows[2].base_sha256 == hashlib.sha256(known.encode()).hexdigest()
    at = texts[3].index(RANDOM)
    assert rows[3].spans == f"random:{at}:{at + len(RANDOM)}" and rows[3].n_assign == 0
    assert [rows[i].spans for i in (0, 1, 4, 5)] == [""] * 4 and rows[10].n_random == 1
    assert secret_scan.find_secrets(empty).count() == 0


def test_random_tokens_in_one_case_are_secrets(spark):
    # Keys and slugs made up for the test.
    keys = ["q7zt0xbl3vkp9rwy2mnd5hsj8fgc1tea", "Q7ZT0XBL3VKP9RWY2MND5HSJ8FGC1TEA", "k5xw4zjq7mvt2ybr6hnp3gdc5sfu7lqa"]
    ordinary = ["summer2024collectionoverview", "/en/2024/how-to-plant-3-trees", "internationalisation18notes"]
    found = secret_scan.find_secrets(frame(spark, [f"see {t} there" for t in keys + ordinary])).orderBy("doc_id").collect()
    assert [[(s.start, s.end) for s in r.spans] for r in found] == [[(4, 36)]] * 3 + [[]] * 3


def test_long_keys_are_judged_by_their_own_alphabet(spark):
    # Random keys made up for the test.
    rng = random.Random(5)
    both = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(both + more, k=3200)) for more in ("", "+/", "-_") for _ in range(10)]
    found = secret_scan.find_secrets(frame(spark, keys)).collect()
    assert sum([(s.start, s.end) for s in r.spans] == [(0, 3200)] for r in found) >= 28


def test_untested_tokens_leave_the_limit_alone(spark):
    # A short key, which carries little evidence, and paths, all made up for the test.
    paths = " ".join(f"/en/2024/how-to-plant-trees/{i}" for i in range(3000))
    found = secret_scan.find_secrets(frame(spark, ["see hqzwsdxkobg3mtarynce there", paths])).orderBy("doc_id").collect()
    assert [[(s.start, s.end) for s in r.spans] for r in found] == [[(4, 24)], []]


def test_redaction_keeps_the_rest(spark):
    docs = frame(spark, [f"a password={HEX} b AKIA{'A1' * 8} c", "clean", None, ""])
    got = {r.doc_id: r for r in secret_scan.redact(docs).collect()}
    assert [got[i].text for i in range(4)] == ["a [secret] b [secret] c", "clean", None, ""] and got[0].shard == "own"


def test_archives_round_trip(spark, tmp_path):
    big = "é" * 700
    rows = [(1, "http://a/\r\nx", big), (5, None, big), (9, "u", big), (9, "u", big), (2, "u", "small"), (3, "u", "small"), (4, "u", None), (None, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = warc_bundles.write_bundles(pages, str(tmp_path / "a"))
    got = warc_bundles.read_bundles(spark, str(tmp_path / "a")).collect()
    digest = hashlib.sha1(big.encode()).hexdigest()
    assert sorted((r.record_id or 0, r.record_type, r.refers_to) for r in got) == [(0, "response", None), (1, "revisit", 9), (2, "response", None), (3, "response", None), (4, "response", None), (5, "revisit", 9), (9, "response", None), (9, "response", None)]
    assert all(r.payload_digest == digest and r.payload_bytes == 1400 for r in got if r.record_id in (1, 5, 9))
    assert [bytes(r.payload).decode() for r in warc_bundles.fetch_records(index, str(tmp_path / "a"), [2]).collect()] == ["small"]
    warc_bundles.write_bundles(pages.limit(0), str(tmp_path / "b"))
    assert warc_bundles.read_bundles(spark, str(tmp_path / "b")).count() == 0


def test_text_statistics_match_brute_force(spark):
    line = " ".join(words(12, 1))
    texts = [None, "", " \n\t", "one", "a b c d e f g h", "x " * 30, f"{line}\n{line}\n \n{line} tail", " ".join(words(300, 2)) + " " + line + " # $ " + line, "é#*\x0bz"]
    got = {r.doc_id: r for r in decision_list.statistics(frame(spark, texts)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        at = defaultdict(list)
        for j in range(len(w) - 7):
            at[tuple(w[j : j + 8])].append(j)
        repeated = {k for js in at.values() if len(js) > 1 for j in js for k in range(j, j + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][1:]) == want, i


def test_learned_rules_hold_on_other_rows():
    rng = np.random.Generator(np.random.PCG64(1))
    make = lambda n: {"a": rng.random(n), "b": rng.random(n), "noise": rng.random(n)}
    bad = lambda x: ((x["a"] > 0.7) & (x["b"] > 0.5)) | (x["b"] < 0.1)
    x, other = make(3000), make(3000)
    found = np.zeros(3000, bool)
    for rule in decision_list.learn(x, bad(x)):
        found |= decision_list.covers(rule, other)
    assert (found == bad(other)).mean() > 0.97
    assert decision_list.learn(x, np.zeros(3000, bool)) == []


def test_quality_without_labels(spark, empty):
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    judged, rules = decision_list.judge(frame(spark, ["a b", None]), labels)
    assert rules == [] and [r.rule for r in judged.collect()] == [None, None]
    assert decision_list.judge(empty, labels)[0].count() == 0


def linked(texts, percent=80):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    name = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((name[i], name[j]))
                name = [low if n == high else n for n in name]
    return [(len(s), n) for s, n in zip(sets, name, strict=True)]


def test_near_duplicates_match_brute_force(spark, empty):
    rng = random.Random(4)
    base, passage = words(120, 5), words(50, 6)
    texts = [None, "", " ", "two words", "TWO words", "two", " ".join(base)]
    for i in range(60):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = f"new{i}"
        texts.append(" ".join(copy))
    # A cloud of copies around the limit: some are linked with the original, some with each other.
    edits = words(40, 8)
    for i in range(80):
        copy = words(120, 10)
        for _ in range(rng.randrange(8)):
            copy[rng.randrange(12) * 10] = rng.choice(edits)
        texts.append(" ".join(copy))
    chain = words(100, 7)
    texts += [" ".join(chain[i * 4 : i * 4 + 60]) for i in range(10)]
    texts += [" ".join(words(rng.randrange(5, 40), 100 + i) + passage) for i in range(60)]
    texts += [" ".join(words(3000, 9))] * 3
    got = jaccard_join.similar_groups(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == linked(texts)
    assert jaccard_join.similar_groups(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    a, b = " ".join(words(60, 1)), " ".join(words(60, 2))
    rows = [(1, a), (1, a), (2, a + " end"), (None, a), (None, b), (None, b), (3, ""), (3, ""), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (None, b), (3, ""), (3, ""), (4, None)], key=str)


def test_toxicity_on_held_out_texts(spark, empty):
    rng = random.Random(2)

    def text(i, toxic):
        w = words(rng.randrange(30, 90), i)
        for _ in range(4 if toxic else 0):
            w[rng.randrange(len(w))] = rng.choice(["grumpf", "Grumpfish,", "blorken"])
        return " ".join(w)

    rows = [(i, text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 500").select("doc_id", "toxic", (1 - F.col("toxic")).alias("calm"))
    chain = toxicity.train(docs, labels, ["calm", "toxic"])
    held_out = toxicity.score(docs, chain).where("doc_id >= 500").collect()
    assert sum(r.is_toxic == (r.doc_id % 4 == 0) for r in held_out) / len(held_out) > 0.98
    assert [r.is_toxic for r in toxicity.score(frame(spark, [None, ""]), chain).collect()] == [False, False]
    assert toxicity.score(empty, chain).count() == 0
    assert toxicity.train(docs, labels.limit(0), ["toxic"]).words == []


def test_mix_reaches_its_targets(spark, empty):
    texts = [" ".join(["w"] * (1 + i * 7 % 50)) for i in range(600)] + [None, ""]
    docs = frame(spark, texts)
    rows = mixing.taken_words(docs, [5.0, 2.0, 1.0]).collect()
    taken = defaultdict(int)
    for r in rows:
        taken[r.source_size, r.target] += r.taken
        assert r.taken <= 3 * r.size
    assert all(abs(t - target) <= 50 for (_, target), t in taken.items()) and len(taken) == 4
    mixed = mixing.mix(docs, [5.0, 2.0, 1.0], shard_size=2000)
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert copies == {r.doc_id: r.copies for r in rows if r.copies}
    again = mixing.mix(docs.repartition(7), [5.0, 2.0, 1.0], shard_size=2000)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, again.collect()))
    assert mixing.mix(empty, [1.0]).count() == 0


def test_a_large_source_among_many_reaches_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_BLOCKS", 100)
    rows = spark.range(1500).selectExpr("id as doc_id", "'a few words' as text", "if(id < 500, 'large', concat('s', id % 80)) as source")
    large = mixing.taken_words(rows, [1.0]).where("source_size = 1500").agg(F.sum("taken"), F.first("target")).first()
    assert abs(large[0] - large[1]) <= 0.02 * 1500


def test_targets_are_shared_again_beyond_the_limit():
    assert mixing.targets([10, 100, 0], [5, 1, 1]) == [30.0, 80.0, 0.0]
    quotas = np.array([7, 90, 3])
    split = mixing.split_quotas(quotas, 9, np.random.Generator(np.random.PCG64(0)))
    assert (split.sum(0) == quotas).all() and np.ptp(split.sum(1)) <= 1


def test_neighbours_against_brute_force(spark):
    rng = np.random.Generator(np.random.PCG64(3))
    x = (rng.normal(size=(12, 8))[rng.integers(12, size=1500)] + 0.3 * rng.normal(size=(1500, 8))).astype("float32")
    x[200:700] = x[200]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(5000, None, 1), (5050, [0.0] * 8, 1), (5100, [float("nan")] * 8, 1), (5150, [1.0], 1), (5200, [None] * 8, 1), (None, [1.0] * 8, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    got = defaultdict(list)
    for r in kmeans_tree.search(vectors, F.col("vec_id") % 50 == 0, block_rows=100).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    found = 0
    for q in range(0, 1500, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        found += len(set(np.lexsort((np.arange(1500), -score))[:5].tolist()) & set(got[q]))
    assert set(got) == set(range(0, 1500, 50)) and found / 150 >= 0.9
    assert got[250] == [200, 201, 202, 203, 204]
    assert kmeans_tree.search(vectors.limit(0), F.lit(True)).count() == 0


def test_sampled_pieces_are_lossless_and_follow_the_key(spark, empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", " ", "\n\n", "▁ literal ▁", "日本語 \U0001f600 é\r\n\tx", "a" * 500, " " * 100, "internationalisation of several words " * 40]
    docs = frame(spark, texts)
    got = {r.doc_id: r for r in piece_sampling.tokenize(docs, model, sharpness=0.3).collect()}
    assert all(r.restored for r in got.values()) and got[0].piece_ids is None and got[1].piece_ids == []
    again = {r.doc_id: r.piece_ids for r in piece_sampling.tokenize(docs.repartition(5), model, sharpness=0.3).collect()}
    assert again == {i: r.piece_ids for i, r in got.items()}
    other = {r.doc_id: r.piece_ids for r in piece_sampling.tokenize(docs, model, sharpness=0.3, seed=2).collect()}
    assert other[8] != got[8].piece_ids and piece_sampling.tokenize(empty, model).count() == 0


def test_samples_follow_the_lattice():
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sampler = piece_sampling.PieceSampler(model, sharpness=0.2)
    chance = {sampler.spelled[i].decode(): c for i, c in zip(sampler.ids.tolist(), sampler.chances.tolist(), strict=True)}

    def paths(text):
        if not text:
            yield (), 1.0
        for k in range(1, len(text) + 1):
            if text[:k] in chance:
                for rest, p in paths(text[k:]):
                    yield (text[:k], *rest), chance[text[:k]] * p

    all_ = dict(paths(" then"))
    ids, bounds = sampler.encode(["then"] * 20_000, np.arange(20_000, dtype=np.uint64))
    seen = defaultdict(int)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        seen[tuple(sampler.spelled[i].decode() for i in ids[a:b])] += 1
    for path, p in all_.items():
        assert abs(seen[path] / 20_000 - p / sum(all_.values())) < 0.015


def test_shards_are_even_and_stable(spark, empty):
    names = [f"n{i}" for i in range(20)]
    table, less = sharding.lookup_table(names), sharding.lookup_table(names[:-1])
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1
    assert ((table != less) & (table != 19)).mean() < 0.05
    placed = sharding.place(frame(spark, ["x"] * 500 + [None]), names, ["doc_id"])
    assert placed.where("shard is null").count() == 0 and placed.columns.count("shard") == 1
    assert sharding.place(empty, names, ["doc_id"]).count() == 0


def test_url_verdicts(spark):
    rules = [url_filter.Rule("allow", "org"), url_filter.Rule("block", "example.org", "/es/")]
    cases = {
        "http://A.Example.ORG/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://casino.org/x#y": ("casino.org", "/x", "org/", "allow"),
        "http://notexample.org": ("notexample.org", "", None, "allow"),
        "http://big-casino.com/": ("big-casino.com", "/", None, "block"),
        "http://free.com/alphabet": ("free.com", "/alphabet", None, "allow"),
        "http://free-bets.com/free": ("free-bets.com", "/free", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    got = url_filter.judge_urls(pages, rules=rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(cases.values())


def test_vocabulary_covers_unwanted_sites_and_spares_others():
    automaton = url_filter.build_automaton(url_filter.STRICT, url_filter.SOFT, url_filter.HOST, url_filter.HARMLESS)
    blocked = ["http://best-casinos.com/", "http://adult.site.com/a", "http://ad-tracker.net/i?x", "http://cdn.adserver.net/", "http://x.com/buy/cheap_pills", "http://a.com/sports_betting"]
    allowed = ["http://adult-education.com/", "http://a.com/health/adult/", "http://a.com/tracks/tracking", "http://a.com/alphabets", "http://a.com/ad_hoc/free-software/deals", "adult"]
    judged = [strict >= 1 or soft >= 2 for strict, soft in (url_filter.count_terms(u, automaton) for u in blocked + allowed)]
    assert judged == [True] * len(blocked) + [False] * len(allowed)


@pytest.mark.parametrize("n", [1, 2, 7, 40])
def test_lookup_table_matches_taking_turns(n):
    """Each shard writes down its whole order of preference and takes the first free slot in turn."""
    slots, shards = 101, [f"shard-{i}" for i in range(n)]
    orders = []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        first, step = int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:], "big") % (slots - 1) + 1
        orders.append([(first + k * step) % slots for k in range(slots)])
        assert sorted(orders[-1]) == list(range(slots))
    owner = {}
    while len(owner) < slots:
        for i, order in enumerate(orders):
            free = [slot for slot in order if slot not in owner]
            if free:
                owner[free[0]] = i
    assert sharding.lookup_table(shards, slots).tolist() == [owner[slot] for slot in range(slots)]


def test_terms_match_a_search_for_each_term():
    """URLs put together at random from terms, other words and separators."""
    rng = random.Random(3)
    lists = {"strict": url_filter.STRICT, "soft": url_filter.SOFT, "host": url_filter.HOST}
    kinds = [(kind, term, form) for kind, terms in lists.items() for term in terms for form in term.split()]
    automaton = url_filter.build_automaton(url_filter.STRICT, url_filter.SOFT, url_filter.HOST, url_filter.HARMLESS)
    pieces = [form for _, _, form in kinds] + list(url_filter.HARMLESS) + ["news", "alpha", "x1", "Été", ""] * 30
    for _ in range(400):
        url = "https://" + "".join(rng.choice(pieces) + rng.choice(["-", ".", "/", "_", "?", "", "%20"]) for _ in range(rng.randrange(8)))
        url = url.upper() if rng.random() < 0.2 else url
        found = lambda form: [m.span(1) for m in re.finditer(rf"(?<![^\W_])(?=({re.escape(form).replace(re.escape('-'), '[^a-z0-9]')})(?![^\W_]))", url.lower())]
        harmless = [span for phrase in url_filter.HARMLESS for span in found(phrase)]
        host_end = min([url.find(c, 8) for c in "/?#" if url.find(c, 8) >= 0], default=len(url))
        strict, soft = set(), set()
        for kind, term, form in kinds:
            for start, end in found(form):
                if not any(a <= start and end <= b for a, b in harmless):
                    (strict if kind == "strict" or (kind == "host" and end <= host_end) else soft).add(term)
        assert url_filter.count_terms(url, automaton) == (len(strict), len(soft - strict)), url


def test_rules_match_a_plain_search(spark):
    """The longest fitting rule by plain string tests, on every pair of host and path."""
    rules = [url_filter.Rule("allow", "org"), url_filter.Rule("block", "a.org", "/es/"), url_filter.Rule("allow", "a.org", "/es/ok"), url_filter.Rule("block", "com", "/de/")]
    hosts, paths = ["org", "a.org", "b.a.org", "ba.org", "A.ORG", "x.com", "com.net", ""], ["", "/", "/es/", "/es/ok/1", "/es", "/de/?q=/es/", "/ES/"]
    urls = [None, "", "a.org/es/"] + [f"http://{h}{p}" for h in hosts for p in paths]
    frame = spark.createDataFrame([(i, u) for i, u in enumerate(urls + urls)], "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(frame, rules=rules).collect()}
    assert len(got) == 2 * len(urls)
    for i, url in enumerate(urls + urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), re.split(r"[?#]", rest[cut:])[0]
        fits = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host) + len(r.path), default=None)
        assert got[i] == (host, path, best and best.host + best.path), url
