"""Frequent accounts and misspelt districts, found without comparing everything with everything."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitscope.functions import norm, trimmed
from benefitscope.operators.latest import distinct_lines
from benefitscope.plans.periods import account_columns


def most_reused_accounts(transfers: DataFrame, share: float = 0.001) -> DataFrame:
    """Accounts with more than `share` of all transfers, and none with less than half of it.

    Each task keeps a summary of its frequent accounts in bounded memory, and the summaries are
    merged; counts are at most `share` / 10 of all transfers off.
    """
    tracked = min(1_000_000, ceil(50 / share))
    # The length in front tells where the account ends.
    known = transfers.select(*account_columns()).dropna()
    name = known.select(F.concat(F.length("bank_account_masked").cast("string"), F.lit(":"), "bank_account_masked", "ifsc_code").alias("account"))
    top = name.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(account, {ceil(2 / share)}, {tracked})").alias("top"))
    found = top.select("n", F.inline("top")).where(F.col("count") > 0.75 * share * F.col("n"))
    size = F.substring_index("item", ":", 1)
    start = F.length(size) + 2
    return found.select(
        F.substring("item", start, size.cast("int")).alias("bank_account_masked"),
        F.substring("item", start + size.cast("int"), F.length("item")).alias("ifsc_code"),
        F.col("count").alias("approx_transfers"),
    )


def suggest_district_spellings(extract: DataFrame, districts: DataFrame, most_edits: int = 2) -> DataFrame:
    """For each unknown district text, the one known district within `most_edits` single-character edits.

    A district's name is cut into one group of letters more than edits are allowed, so one group
    must stand unchanged in a misspelling. Only names that share a group with a text, at about the
    same place, are compared with it. A tie between districts gives no suggestion.
    """
    known = districts.select(trimmed("district").alias("district")).where("district IS NOT NULL").groupBy(F.lower("district").alias("name")).agg(F.min("district").alias("district"))
    texts = distinct_lines(extract).select(trimmed("district").alias("district_text")).where("district_text != ''").groupBy("district_text").agg(F.count("*").alias("lines"))
    unknown = texts.withColumn("text", F.lower("district_text")).join(known, F.col("text") == F.col("name"), "left_anti")

    groups = most_edits + 1
    cut = lambda i: F.floor(F.length("name") * i / groups).cast("int")
    parts = known.select("name", "district", F.explode(F.array(*(F.struct(cut(i).alias("start"), (cut(i + 1) - cut(i)).alias("size")) for i in range(groups)))).alias("cut"))
    index = parts.select("name", "district", F.col("cut.start").alias("start"), F.substring("name", F.col("cut.start") + 1, F.col("cut.size")).alias("letters"))
    # Few (place, size) pairs exist, as names are short; a text is read at these places only.
    places = [tuple(r) for r in index.select("start", F.length("letters").alias("size")).distinct().collect()]
    longest = max((start + size for start, size in places), default=0)
    at = {(max(0, start + move), size) for start, size in places for move in range(-most_edits, most_edits + 1)}
    read = F.array(*(F.substring("text", start + 1, size) for start, size in sorted(at))) if at else F.array().cast("array<string>")
    short = unknown.where(F.length("text") <= longest + most_edits).select("text").distinct()
    pairs = short.select("text", F.explode(F.array_distinct(read)).alias("letters")).join(index, "letters").select("text", "name", "district").distinct()
    near = pairs.withColumn("distance", F.levenshtein("text", "name")).where(F.col("distance") <= most_edits)
    best = near.groupBy("text", "distance").agg(F.count("*").alias("equal"), F.min("district").alias("district"))
    best = best.groupBy("text").agg(F.min(F.struct("distance", "equal", "district")).alias("best")).where("best.equal = 1")
    return unknown.join(best, "text", "left").select("district_text", F.col("best.district").alias("suggested_district"), F.col("best.distance").alias("distance"), "lines")
