"""Finds and removes passages of test sets in training texts.

Every window of `width` consecutive words of a test item goes into a hash set that is
broadcast; an item with fewer words is one window. Each training text's windows are looked up
in the set, and a hit counts only if its words equal the window's. Words are runs of letters and
digits, with A-Z as a-z, so punctuation and line breaks hide nothing.

Training texts are read where they lie; only hits are shuffled. A test set too large for one
broadcast is looked up in parts, all within one job.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitscope.session import new_work_dir

#: Characters that part words, once A-Z are a-z; and the same for the text as it stands.
PARTING = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
PARTING_AS_WRITTEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: Windows and characters of windows that one broadcast holds at most.
MAX_WINDOWS, MAX_CHARS = 500_000, 64_000_000


def plain_words(text: Column) -> Column:
    """The words of a text in order, with A-Z as a-z; none for NULL."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(lower, f"[{PARTING}]+", -1), lambda w: w != "")


def _starts(n: Column, width: int) -> Column:
    """How many windows of `width` words a text of n words has."""
    return F.greatest(n - width + 1, F.lit(0))


def _hashes(codes: Column, width: int) -> Column:
    """The hashes of all windows of `width` words, from the hashes of the words."""
    at = F.slice(F.sequence(F.lit(0), F.greatest(F.size(codes) - width, F.lit(0))), F.lit(1), _starts(F.size(codes), width))
    return F.transform(at, lambda i: F.xxhash64(*(F.get(codes, i + j) for j in range(width))))


def _coded(words: str) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def item_windows(benchmark: DataFrame, key: str = "item_id", text: str = "text", width: int = 10) -> DataFrame:
    """(window, hash, width, gram, items): each distinct window of the test items, written and numbered."""
    items = benchmark.select(F.col(key).cast("string").alias("item"), plain_words(F.col(text)).alias("words")).withColumn("codes", _coded("words"))
    own = F.least(F.size("words"), F.lit(width))
    hashes = _hashes(F.col("codes"), width)
    for k in range(1, width):
        hashes = F.when(own == k, _hashes(F.col("codes"), k)).otherwise(hashes)
    # The outer form stops Spark from testing every array for emptiness, which would hash each word anew.
    found = items.select("item", "words", own.alias("width"), hashes.alias("hashes")).select("item", "words", "width", F.posexplode_outer("hashes").alias("at", "hash"))
    grams = found.where("hash is not null").select("item", "hash", "width", F.array_join(F.slice("words", F.col("at") + 1, F.col("width")), " ").alias("gram"))
    path = new_work_dir(benchmark.sparkSession, "test-windows")
    windows = grams.groupBy("hash", "width", "gram").agg(F.collect_set("item").alias("items"))
    windows.withColumn("window", F.monotonically_increasing_id()).write.parquet(path)
    return benchmark.sparkSession.read.parquet(path)


def _hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(key, text_hash, start, width, window) for each occurrence of a test window in `words`."""
    size = windows.agg(F.count("*"), F.coalesce(F.sum(F.length("gram")), F.lit(0)), F.sort_array(F.collect_set("width"))).first()
    parts, widths = max(1, -(-size[0] // MAX_WINDOWS), -(-size[1] // MAX_CHARS)), size[2] or [1]
    n = F.size("words")
    coded = docs.withColumn("codes", _coded("words"))
    hashed = coded.select("key", "text_hash", "words", F.concat(*(_hashes(F.col("codes"), k) for k in widths)).alias("hashes"))
    looked_up = hashed.select("key", "text_hash", "words", F.posexplode_outer("hashes").alias("place", "hash"))
    # The windows of all widths lie behind each other in `hashes`, narrow ones first.
    before = F.lit(0)
    for i, k in enumerate(widths):
        before = F.when(F.col("width") == k, sum((_starts(n, other) for other in widths[:i]), F.lit(0))).otherwise(before)
    start = F.col("place") - before
    same = F.array_join(F.slice("words", start + 1, F.col("width")), " ") == F.col("gram")
    found = []
    for part in range(parts):
        held = windows.where(F.pmod("hash", F.lit(parts)) == part).select(F.col("hash").alias("known"), "width", "gram", "window")
        hit = looked_up.join(F.broadcast(held), (F.col("hash") == F.col("known")) & same)
        found.append(hit.select("key", "text_hash", start.alias("start"), "width", "window"))
    return reduce(DataFrame.unionByName, found)


def _merged(places: Column) -> Column:
    """Overlapping and adjoining windows (start, width) as spans (start, end) of words, in order."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(spans: Column, place: Column) -> Column:
        last, end = F.element_at(spans, -1), place["start"] + place["width"]
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], end).alias("end"))
        alone = F.array_append(spans, F.struct(place["start"].alias("start"), end.alias("end")))
        touches = (F.size(spans) > 0) & (F.get(spans, F.size(spans) - 1)["end"] >= place["start"])
        return F.when(touches, F.array_append(F.slice(spans, F.lit(1), F.size(spans) - 1), joined)).otherwise(alone)

    return F.aggregate(F.sort_array(places), none, add)


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", width: int = 10) -> DataFrame:
    """One row per input row: the key, `text_hash`, `n_words`, `spans` and `items`.

    `spans` are the runs of words that occur in test items, as numbers of their first word and
    of the one after the last; `items` are the ids of these items as strings, sorted. Both are
    empty for a clean, empty or NULL text, and without test items. Items without an id count as
    hits but are not listed. Repeated rows each give theirs; other columns are ignored. A text of
    any length is one row, in memory proportional to it.
    """
    windows = item_windows(benchmark, item_key, item_text, width)
    body = F.col(text).cast("string")
    named = docs.select(F.col(key).alias("key"), F.xxhash64(body).alias("text_hash"), body.alias("body"))
    hits = _hits(named.select("key", "text_hash", plain_words(F.col("body")).alias("words")), windows)
    per_text = hits.groupBy("key", "text_hash").agg(F.collect_set(F.struct("start", "width")).alias("places"), F.collect_set("window").alias("hit_windows"))
    path = new_work_dir(docs.sparkSession, "test-passages")
    per_text.select("key", "text_hash", _merged(F.col("places")).alias("spans"), "hit_windows").write.parquet(path)
    found = docs.sparkSession.read.parquet(path)

    listed = found.select("key", "text_hash", F.explode("hit_windows").alias("window")).join(windows.select("window", "items"), "window")
    items = listed.select("key", "text_hash", F.explode("items").alias("item")).groupBy("key", "text_hash").agg(F.sort_array(F.collect_set("item")).alias("items"))
    same = lambda side: F.col("key").eqNullSafe(F.col(f"{side}_key")) & (F.col("text_hash") == F.col(f"{side}_hash"))
    counted = named.select("key", "text_hash", F.size(plain_words(F.col("body"))).cast("long").alias("n_words"))
    spans = found.select(F.col("key").alias("span_key"), F.col("text_hash").alias("span_hash"), "spans")
    items = items.select(F.col("key").alias("item_key"), F.col("text_hash").alias("item_hash"), "items")
    out = counted.join(spans, same("span"), "left").join(items, same("item"), "left")
    none = lambda c, kind: F.coalesce(c, F.array().cast(kind))
    return out.select(F.col("key").alias(key), "text_hash", "n_words", none("spans", "array<struct<start:int,end:int>>").alias("spans"), none("items", "array<string>").alias("items"))


def hit_words(spans: Column) -> Column:
    """The number of words in all spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def without_passages(text: Column, spans: Column) -> Column:
    """The text without the words of the spans and what lies between them."""
    pieces = F.regexp_extract_all(text, F.lit(f"[^{PARTING_AS_WRITTEN}]+|[{PARTING_AS_WRITTEN}]+"), F.lit(0))
    # Words and gaps take turns; a gap belongs to the word before it.
    first = F.when(text.rlike(f"^[{PARTING_AS_WRITTEN}]"), 1).otherwise(0)
    number = lambda i: F.floor((i - first) / 2)
    kept = F.filter(pieces, lambda _, i: ~F.exists(spans, lambda s: (number(i) >= s["start"]) & (number(i) < s["end"])))
    return F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(text)


def decontaminate(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", most_share: float = 0.5, **options) -> DataFrame:
    """The rows without test passages; rows with more than `most_share` of their words in such go.

    Clean, empty and NULL texts stay as they are, and so do all other columns.
    """
    found = find_passages(docs, benchmark, key, text, **options).where(F.size("spans") > 0)
    hit = found.select(F.struct(F.col(key).alias("key"), "text_hash").alias("hit_row"), F.struct("n_words", "spans").alias("hit")).distinct()
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    same = F.col("row")[key].eqNullSafe(F.col("hit_row.key")) & (F.xxhash64(F.col("row")[text].cast("string")) == F.col("hit_row.text_hash"))
    joined = docs.select(row).join(hit, same, "left").where(F.col("hit").isNull() | (hit_words(F.col("hit.spans")) <= most_share * F.col("hit.n_words")))
    cleaned = F.when(F.col("hit").isNull(), F.col("row")[text]).otherwise(without_passages(F.col("row")[text], F.col("hit.spans")))
    return joined.select(*(cleaned.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
