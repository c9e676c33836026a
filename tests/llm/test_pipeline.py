"""The corpus pipeline as a whole, and its stages on odd rows. All texts and keys are made up."""

import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from benefitscope.llm import secret_scan, sharding, url_filter
from tests.llm.test_corpus import HEX, RANDOM, words

NAMES = ["chain_p", "row_no", "ROW_HASH", "mix_source", "mix_to", "mix_shards", "piece_text", "piece_seed", "Placed_Slot", "placed_shard", "url_parts"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of which every fifth is an insult, with copies, a secret, a long text and empty ones."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [" ".join(words(40, i) + (["dumbfool", "stinkhead"] * 3 if i % 5 == 0 else [])) for i in range(300)]
    texts += [texts[1], texts[1] + " end", f"{texts[2]} password={HEX}{RANDOM}", " ".join(words(30_000, 999)), None, "", " \n"]
    rows = [(i, t, None, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), *["x"] * len(NAMES)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, note string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in NAMES)
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_the_whole_pipeline(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    rows = out.collect()
    kept = {r.doc_id for r in rows}
    assert out.columns == [*docs.columns, "piece_ids", "n_pieces", "restored"]
    assert kept <= {i for i in range(307) if i >= 300 or i % 5} - {300, 301} and len(kept) > 230
    assert all(r.restored for r in rows) and not any(HEX in (r.text or "") for r in rows)
    assert all(r[n] == "x" for r in rows for n in NAMES)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables_and_repeated_rows(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert stage(spark, docs.limit(0), folder).count() == 0
    odd = docs.where("doc_id >= 302").withColumn("doc_id", F.when(F.col("doc_id") != 304, F.col("doc_id")))
    kept = stage(spark, odd.unionByName(odd), folder)
    assert set(docs.columns) <= set(kept.columns)
    if name == "near duplicates":  # texts without words all stay
        assert kept.groupBy("text").count().where("count > 1 AND text RLIKE '[a-z]'").count() == 0
    elif name != "source mix":
        assert kept.count() == 10


def test_columns_with_clashing_names(spark):
    rows = spark.createDataFrame([(1, "http://example.org/a", *["x"] * (len(NAMES) + 2))], f"id long, url string, {', '.join(f'{n} string' for n in NAMES)}, Host string, SHARD string")
    judged = url_filter.judge_urls(rows)
    assert [c.lower() for c in judged.columns].count("host") == 1 and judged.first().host == "example.org"
    placed = sharding.place(rows, ["a", "b"], ["id"])
    assert [c.lower() for c in placed.columns].count("shard") == 1 and placed.first().shard in ("a", "b")


def test_many_secrets_in_one_text(spark):
    one = f"é password={HEX} and "
    docs = spark.createDataFrame([(1, one * 8_000 + "end"), (2, None), (3, f"AKIA{'B2' * 8}")], "doc_id long, text string")
    began = time.monotonic()
    got = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert got == {1: "é [secret] and " * 8_000 + "end", 2: None, 3: "[secret]"}
    assert time.monotonic() - began < 60
