"""Jobs over the tables `documents`, `labels`, `benchmark`, `pages` and `embeddings` of a folder.

Each takes a session and the folder, and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitscope.llm import decision_list, decontamination, jaccard_join, kmeans_tree, mixing, piece_sampling, secret_scan, sharding, toxicity, url_filter, warc_bundles
from benefitscope.llm.url_filter import ALLOW, BLOCK, Rule
from benefitscope.session import new_work_dir

MIX_WEIGHTS = [5.0, 2.0, 1.0]
SHARDS = [f"shard-{i:03d}" for i in range(64)]
URL_RULES = [
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]
#: Toxicity is predicted after low quality, whose probability it may use.
TOXIC_CHAIN = ["low_quality", "toxic"]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def piece_model() -> str:
    """The vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a hash of the known kinds' spans, and all spans."""
    return secret_scan.digest(secret_scan.find_secrets(_read(spark, folder, "documents")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to WARC bundles and returns what the bundles hold."""
    out = new_work_dir(spark, "warc")
    warc_bundles.write_bundles(_read(spark, folder, "pages"), out)
    records = warc_bundles.read_bundles(spark, out)
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether fixed limits and learned rules keep it."""
    judged, _ = decision_list.judge(_read(spark, folder, "documents"), _read(spark, folder, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *decision_list.COUNTS, failed.alias("base_failed"), (~failed & F.col("rule").isNull()).alias("kept"), "rule")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicate documents that each document belongs to."""
    return jaccard_join.similar_groups(_read(spark, folder, "documents"))


def toxicity_chain(spark: SparkSession, folder: str) -> toxicity.Chain:
    labels = _read(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.train(_read(spark, folder, "documents"), labels, TOXIC_CHAIN)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probabilities of low quality and toxicity, and the decisions."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score(docs, toxicity_chain(spark, folder)).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources by weight takes of each document."""
    return mixing.taken_words(_read(spark, folder, "documents"), MIX_WEIGHTS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of each vector whose id is divisible by 50."""
    return kmeans_tree.search(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the same text."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return piece_sampling.tokenize(docs, piece_model()).drop("text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard that each document belongs to."""
    return sharding.place(_read(spark, folder, "documents").select("doc_id", "source", "n_chars"), SHARDS, ["doc_id"])


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether rules or the vocabulary let each page's URL pass."""
    return url_filter.judge_urls(_read(spark, folder, "pages").select("page_id", "url"), rules=URL_RULES).drop("url")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of `benchmark`, and in which items."""
    found = decontamination.find_passages(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    items, n_hit = F.sha2(F.array_join("items", ","), 256), decontamination.hit_words(F.col("spans"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (n_hit > 0).alias("contaminated"))
