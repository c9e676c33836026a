"""Prepares a training corpus from `documents`: filter, deduplicate, redact, mix, tokenize.

Every stage takes the session, the documents that the stage before it kept, and the folder of
the source tables. Its result is written before the next stage reads it, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitscope.llm import jaccard_join, jobs, mixing, piece_sampling, secret_scan, toxicity
from benefitscope.llm.words import free_name
from benefitscope.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't find toxic."""
    scored = toxicity.score(docs, jobs.toxicity_chain(spark, sf_dir))
    return scored.where(~F.col("is_toxic")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the least id.

    Repeated rows are near duplicates too, so one of them stays. Rows without an id stay only
    if no row of their group has one, and then a single one does. Rows without words all stay.
    """
    path, number, hash_ = new_work_dir(spark, "numbered-documents"), free_name("row_no", docs.columns), free_name("row_hash", docs.columns)
    docs.select("*", F.xxhash64(*docs.columns).alias(hash_), F.monotonically_increasing_id().alias(number)).write.parquet(path)
    rows = spark.read.parquet(path)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", hash_, number)
    found = jaccard_join.similar_groups(rows, key=number).join(rows.select(number, hash_, "doc_id"), number)
    kept = found.groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first")[number].alias(number))
    return rows.join(kept, number, "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for, dealt into shuffled shards."""
    return mixing.mix(docs, jobs.MIX_WEIGHTS).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with the ids of a sampled segmentation."""
    return piece_sampling.tokenize(docs, jobs.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to `documents` and returns the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/stage-{i}")
        docs = spark.read.parquet(f"{out}/stage-{i}")
    return docs
