"""Finds credentials in texts: known shapes first, then tokens that look random.

Known shapes are assignments to a secret's name, access keys and long hexadecimal runs. Other
long tokens go through a battery of randomness tests for the encoding their symbols suggest.
A token counts as a secret when it passes the battery and when ordinary text of its length
would so rarely look like it that the expected share of false finds stays below a limit.

Everything here is a Spark expression, evaluated within the row; only a histogram of at most a
few hundred rows is aggregated over the corpus.
"""

from __future__ import annotations

from math import log10

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitscope.llm.words import let, running
from benefitscope.session import new_work_dir

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
MIN_VALUE = 6
#: What every assignment and every tested token contains; quick to look for.
ASSIGNED = r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""
DIGIT = "[0-9]"

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ["assign", "access", "hex", "random"]

SPANS = "array<struct<start:int,rank:int,end:int,evidence:double>>"

BASE16 = "0123456789ABCDEF"
#: Alphabets of tokens with letters in one case, written in capitals, and in both cases. The
#: first that holds all of a token's symbols is taken. URL-safe base 64 is read as the standard one.
ONE_CASE = [BASE16, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHJKMNPQRSTVWXYZ", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
BOTH_CASES = [
    "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
]

#: Groups of letters, and their shares of the letters of ordinary text in European languages.
TEXT_LETTERS = {"AEINORST": 0.64, "BCDFGHLMPU": 0.29, "JKQVWXYZ": 0.07}
#: Chance that a character of an ordinary name or path with digits is of another class (capital,
#: small letter or digit) than the one before it.
TEXT_CHANGE = 0.2
#: Chance that a letter or digit of ordinary text is a base-16 symbol in one case.
TEXT_BASE16 = 0.35
#: Two-sided normal limit of the battery's tests: one random token in a thousand fails each.
BATTERY_Z = 3.29
#: Evidence is -log10 of the p-value, kept in steps of this size for the false-discovery limit.
STEP, MOST = 0.05, 40.0


def _spans(text: Column, pattern: str, rank: int, evidence=lambda hit: F.lit(None).cast("double"), keep=None, needs: str | None = None) -> Column:
    """Leftmost non-overlapping matches; positions add up the lengths of gaps and matches.

    Only texts that match `needs` and the pattern pay for more than these two looks.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(pieces: Column) -> Column:
        before = running(F.transform(pieces, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["hit"]), F.lit(0))), F.lit(0), lambda a, b: a + b)
        return let(before, lambda at: F.transform(pieces, lambda p, i: let(F.get(at, i) + F.length(p["gap"]), lambda start: F.struct(start.alias("start"), (start + F.length(p["hit"])).alias("end"), p["hit"].alias("hit")))))

    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"))
    found = F.filter(let(pieces, place), lambda x: x["hit"].isNotNull())
    if keep is not None:
        found = F.filter(found, lambda x: keep(x["hit"]))
    spans = F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), evidence(x["hit"]).alias("evidence")))
    worth = text.rlike(pattern) if needs is None else text.rlike(needs) & text.rlike(pattern)
    return F.when(worth, spans.cast(SPANS)).otherwise(F.array().cast(SPANS))


def _unlike_text(token: Column, cases: int) -> Column:
    """log10 of how much likelier a random draw gives the token's classes and letters than text.

    Ordinary text reaches a value of x with a chance of at most 10**-x, whatever its length, so
    this serves as -log10 of a p-value. `cases` is how many cases the token's letters have.
    """
    bare = F.translate(token, "+/_-", "")
    letters = F.translate(F.upper(bare), "0123456789", "")
    n, n_letters, runs = F.length(bare), F.length(letters), F.regexp_count(bare, F.lit("[a-z]+|[A-Z]+|[0-9]+"))
    symbols = 10 + 26 * cases
    drawn = n_letters * log10(26 / symbols) + (n - n_letters) * log10(10 / symbols)
    written = (runs - 1) * log10(TEXT_CHANGE / cases) + (n - runs) * log10(1 - TEXT_CHANGE) - log10(1 + cases)
    for group, share in TEXT_LETTERS.items():
        drawn += (n_letters - F.length(F.translate(letters, group, ""))) * log10(len(group) / 26 / share)
    return drawn - written


def _looks_random(token: Column, alphabet: Column) -> Column:
    """Whether a token passes the battery of randomness tests as a draw from the alphabet.

    Uniformity compares the number of equal symbol pairs with a uniform draw; the runs test
    counts changes between the alphabet's halves; serial correlation compares neighbours.
    """

    def judge(drawn: Column) -> Column:
        x, k, half = drawn["codes"], drawn["k"], F.floor(drawn["k"] / 2)
        n = F.size(x).cast("double")
        zero = F.lit(0.0)
        squares = F.aggregate(F.array_distinct(x), zero, lambda s, v: s + F.pow(F.size(F.filter(x, lambda y: y == v)).cast("double"), F.lit(2.0)))
        uniform = (k / n * squares - n - (k - 1)) / F.sqrt(2.0 * (k - 1) * (n - 1) / n)
        high = F.size(F.filter(x, lambda v: v >= half)).cast("double")
        low = n - high
        next_to = F.arrays_zip(F.slice(x, F.lit(1), F.size(x) - 1).alias("a"), F.slice(x, F.lit(2), F.size(x) - 1).alias("b"))
        runs = 1 + F.size(F.filter(next_to, lambda p: (p["a"] >= half) != (p["b"] >= half)))
        mean = 2 * high * low / n + 1
        runs_z = F.try_divide(runs - mean, F.sqrt((mean - 1) * (mean - 2) / (n - 1)))
        middle, spread = (k - 1) / 2, (k * k - 1) / 12
        serial = F.aggregate(next_to, zero, lambda s, p: s + (p["a"] - middle) * (p["b"] - middle)) / spread / F.sqrt(n - 1)
        return (uniform <= BATTERY_Z) & (F.abs(runs_z) <= BATTERY_Z) & (F.abs(serial) <= BATTERY_Z)

    def coded(t: Column) -> Column:
        codes = F.transform(F.split(t["token"], ""), lambda c: F.instr(t["alphabet"], c) - 1)
        return let(F.struct(codes.alias("codes"), F.length(t["alphabet"]).cast("double").alias("k")), judge)

    return let(F.struct(token.alias("token"), alphabet.alias("alphabet")), coded)


def _first_fit(token: Column, alphabets: list[str]) -> Column:
    """The first alphabet with all of the token's symbols, NULL if there is none."""
    return F.coalesce(*(F.when(token.rlike(f"^[{a}]+$"), F.lit(a)) for a in alphabets))


def token_evidence(token: Column) -> Column:
    """Evidence that a token is random, by the encoding its symbols suggest.

    0 if it fails the tests, NULL if no encoding is suggested and no test made.
    Base 16, 32 and 36 need a digit and letters of one case, and nothing else; base 58, 62 and
    64 need a digit and both cases. Words, paths in one case and plain numbers suggest none.
    """
    digit, lower, upper = token.rlike("[0-9]"), token.rlike("[a-z]"), token.rlike("[A-Z]")
    both = lower & upper
    symbols = F.when(both, F.translate(token, "-_", "+/")).otherwise(F.upper(token))
    alphabet = F.when(digit & both, _first_fit(symbols, BOTH_CASES)).when(digit & (lower | upper), _first_fit(symbols, ONE_CASE))

    def weigh(t: Column) -> Column:
        by_encoding = (
            F.when(t["alphabet"] == BASE16, -F.length(token) * log10(TEXT_BASE16))
            .when(F.length(t["alphabet"]) <= 36, _unlike_text(token, 1))
            .otherwise(_unlike_text(token, 2))
        )
        weight = F.when(_looks_random(t["symbols"], t["alphabet"]), F.least(F.greatest(by_encoding, F.lit(0.0)), F.lit(MOST))).otherwise(0.0)
        return F.when(t["alphabet"].isNotNull(), weight)

    return let(F.struct(symbols.alias("symbols"), alphabet.alias("alphabet")), weigh)


def scan(text: Column) -> Column:
    """All spans of known shapes, and every further long token that has a digit, with its evidence.

    Sorted by start, then kind. Positions count code points; the end is exclusive. NULL and
    empty texts have none. Tokens that overlap a known shape are left out.
    """
    text = F.coalesce(text, F.lit(""))
    known = F.concat(
        _spans(text, ASSIGN, 0, keep=lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) >= MIN_VALUE, needs=ASSIGNED),
        _spans(text, ACCESS, 1),
        _spans(text, HEX, 2),
    )
    tokens = _spans(text, TOKEN, 3, evidence=token_evidence, keep=lambda hit: hit.rlike(DIGIT), needs=DIGIT)
    free = F.element_at(
        F.transform(
            F.array(F.struct(known.alias("known"), tokens.alias("tokens"))),
            lambda s: F.concat(s["known"], F.filter(s["tokens"], lambda t: ~F.exists(s["known"], lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))),
        ),
        1,
    )
    return F.sort_array(free)


def evidence_limit(scanned: DataFrame, spans: str = "spans", false_share: float = 0.05) -> float:
    """The least evidence at which at most `false_share` of the tokens found are ordinary text.

    Benjamini-Hochberg over all tested tokens of the corpus, from a histogram of their
    evidence. Tokens without a test have none and don't count. Longer tokens carry more
    evidence, so short ones need more company.
    """
    tested = scanned.select(F.explode(spans).alias("s")).where("s.rank = 3 and s.evidence is not null").select(F.floor(F.col("s.evidence") / STEP).cast("int").alias("step"))
    steps = sorted(((r["step"], r["n"]) for r in tested.groupBy("step").agg(F.count("*").alias("n")).collect()), reverse=True)
    total, found, limit = sum(n for _, n in steps), 0, float("inf")
    for step, n in steps:
        found += n
        if step > 0 and total * 10 ** (-step * STEP) <= false_share * found:
            limit = step * STEP
    return limit


def decided(spans: Column, limit: float) -> Column:
    """Spans of known shapes, and of tokens with enough evidence."""
    return F.filter(spans, lambda s: (s["rank"] < 3) | (s["evidence"] >= limit))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", false_share: float = 0.05) -> DataFrame:
    """One row per input row: the key and `spans`, an array of (start, rank, end, evidence).

    `rank` is the index in KINDS. Rows with a NULL or empty text have an empty array; repeated
    rows each give theirs; other columns are ignored. The scan is written once to the shared
    work folder, so texts are read a single time.
    """
    path = new_work_dir(docs.sparkSession, "secret-spans")
    docs.select(F.col(key), scan(F.col(text)).alias("spans")).write.parquet(path)
    scanned = docs.sparkSession.read.parquet(path)
    return scanned.withColumn("spans", decided(F.col("spans"), evidence_limit(scanned, false_share=false_share)))


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]", false_share: float = 0.05) -> DataFrame:
    """The input with each secret replaced by `mark`; texts without one stay as they are.

    Overlapping spans are replaced together. All columns are kept.
    """
    limit = evidence_limit(docs.select(scan(F.col(text)).alias("spans")), false_share=false_share)
    body = F.col(text)

    def rewrite(spans: Column) -> Column:
        covered = running(F.transform(spans, lambda s: s["end"]), F.lit(0), lambda a, b: F.greatest(a, b))
        return let(covered, lambda c: let(F.encode(body, "UTF-32"), lambda wide: around(spans, c, wide)))

    def around(spans: Column, covered: Column, wide: Column) -> Column:
        """Each gap before a secret is cut from text of four bytes a character, so its place needs no search."""
        cut = lambda a, b: F.decode(F.substring(wide, 4 * a + 1, 4 * (b - a)), "UTF-32")
        gaps = F.transform(spans, lambda s, i: F.when(s["start"] >= F.get(covered, i), F.concat(cut(F.get(covered, i), s["start"]), F.lit(mark))).otherwise(""))
        return F.concat(F.array_join(gaps, ""), cut(F.array_max(F.transform(spans, lambda s: s["end"])), F.length(body)))

    clean = F.element_at(F.transform(F.array(decided(scan(body), limit)), lambda s: F.when(F.size(s) > 0, rewrite(s)).otherwise(body)), 1)
    return docs.withColumn(text, clean)


def digest(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts per kind, a hash of the known shapes' spans, and all spans as text."""

    def listed(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")

    return found.select(
        key,
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])),
        F.sha2(listed(F.filter("spans", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count(3).alias("n_random"),
    )
