"""Loading in parts, edge values and the typed fact table, on small hand-made rows."""

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from benefitscope import jobs
from benefitscope.functions import pct
from benefitscope.operators.components import components, connected_components
from benefitscope.operators.latest import distinct_whole_lines
from benefitscope.plans import constraints, monitoring, payments, warehouse
from benefitscope.sources.tables import EXTRACT_COLUMNS, EXTRACT_SCHEMA, read_extract


def line(no, **fields):
    """A made-up extract line that breaks no rule, with some fields changed."""
    usual = {c: None for c in EXTRACT_COLUMNS} | {
        "beneficiary_id": f"B{no}", "application_id": f"A{no}", "application_date": "2024-08-01", "district": "pune",
        "division": "Pune", "area_type": "Urban", "declared_gender": "Female", "age_at_application": "30",
        "monthly_benefit_rs": "1500", "application_status": "ACTIVE ", "ekyc_status": "Completed",
        "family_member_govt_employee": "No", "income_tax_payer_in_family": "No", "also_on_farmer_scheme": "No",
        "declaration_submitted": "Yes", "aadhaar_bank_linked_npci": "Yes",
    }
    landing = {"extract_file": "week1.csv", "line_no": no, "extracted_at": dt.datetime(2024, 8, 2)}
    row = usual | landing | fields
    return tuple(row[f.name] for f in EXTRACT_SCHEMA)


@pytest.fixture
def districts(spark):
    return spark.createDataFrame([("pune", "Pune", "Pune")], "district_key string, dim_district string, dim_division string")


def test_lines_that_land_later_in_a_batch_are_merged(spark, small, tmp_path):
    raw = read_extract(spark, small)
    half = raw.where("line_no % 2 = 0")
    whole = warehouse.upsert_extract(spark, raw, str(tmp_path / "a"))
    warehouse.upsert_extract(spark, half, str(tmp_path / "b"))
    parts = warehouse.upsert_extract(spark, raw, str(tmp_path / "b"))
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    more = spark.createDataFrame([(900, 901), (901, 900), (950, 950), (None, 3)], "a long, b long")
    found = {r.node: r.label for r in components(links.union(more), "a", "b").collect()}
    assert found == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_members_of_shared_groups_are_one_component(spark):
    rows = [(i, g) for i in range(200) for g in (f"x{i // 2}", f"y{(i + 1) // 2}")] + [(500, "alone")]
    found = {r.node: r.label for r in connected_components(spark.createDataFrame(rows, "node long, group string")).collect()}
    assert found == {i: 0 for i in range(200)} | {500: 500}


def test_rates_of_very_large_sums(spark):
    row = spark.sql("SELECT 9000000000000000000L AS a, 9100000000000000000L AS b").select(pct("a", "b", 2)).first()
    assert str(row[0]) == "98.90"


def test_an_unknown_payment_date_is_no_wait(spark):
    rows = [line(1, first_payment_date="1900-01-01"), line(2, first_payment_date="2024-08-11"), line(3, first_payment_date="2024-08-31")]
    found = payments.payment_latency_by_division(spark.createDataFrame(rows, EXTRACT_SCHEMA)).collect()
    assert [(r.paid_applicants, r.mean_days, r.max_days) for r in found] == [(2, 20.0, 30)]


def test_whole_lines_keep_every_text(spark):
    # Made-up fields that are hard to carry as text.
    texts = ["", " ", None, "null", '{"a": 1}', "two\r\nlines\t", "\\u0041", 'say "x"', "\u0001\u00e9\U0001f600"]
    rows = [line(i, taluka_ward_anganwadi=t) for i, t in enumerate(texts)]
    found = distinct_whole_lines(spark.createDataFrame(rows * 2, EXTRACT_SCHEMA)).orderBy("line_no").collect()
    assert [tuple(r) for r in found] == [tuple(r) for r in spark.createDataFrame(rows, EXTRACT_SCHEMA).collect()]


def test_identity_report_agrees_with_clusters(spark, small):
    report = jobs.duplicate_identity_report(spark, small).collect()
    clusters = jobs.duplicate_identity_clusters(spark, small).collect()
    assert {(r.cluster_id, r.applicants) for r in report} == {(r.cluster_id, r.cluster_size) for r in clusters}


def test_constraints_count_their_violations(spark, small):
    tables = [jobs.read_districts(spark, small), jobs.read_installments(spark, small), jobs.read_budgets(spark, small)]
    known = f" {tables[0].first().district.upper()}"
    changes = {2: {}, 3: {"application_id": " a2 "}, 4: {"district": "nowhere"}, 5: {"district": None}, 6: {"beneficiary_id": None, "application_id": "A4"}}
    extract = [line(no, **{"district": known} | fields) for no, fields in [*changes.items(), (2, {})]]
    twice = tables[0].union(tables[0].limit(1).withColumn("division", F.lit(" ")))
    found = constraints.table_constraints(spark.createDataFrame(extract, EXTRACT_SCHEMA), twice, *tables[1:]).collect()
    bad = {(r.table_name, r.column_name, r.rule): r.violations for r in found}
    assert len(bad) == len(found) == 34
    assert bad["applications_raw", "application_id", "unique"] == 1
    assert bad["applications_raw", "district", "reference"] == 2
    assert bad["district_summary", "district", "unique"] == 1
    assert bad["district_summary", "division", "required"] == 1
    assert bad["installment_schedule", "credit_date", "reference"] == 0


IDENTITY = "beneficiary_id string, aadhaar_number_masked string, birth_year_approx string, bank_account_masked string, ifsc_code string, district string"


def test_identity_links_read_applicants_once(spark, capsys):
    people = spark.createDataFrame([("a", "1", "1990", "7", "N", "X"), ("b", None, "1990", "7", "n ", "x"), ("c", "1", "1990", " ", "N", "X")], IDENTITY)
    links = monitoring.identity_links(people)
    assert sorted(r["beneficiary_id"] for r in links.collect()) == ["a", "a", "b"]
    capsys.readouterr()
    monitoring.identity_links(people).explain()
    assert capsys.readouterr().out.count("Scan ") == 1


def test_shared_identities_are_found_once(spark, monkeypatch, capsys):
    people = spark.createDataFrame([(b, "1", "1990", "7", "N", "X") for b in "ab"] + [("c", "2", "1990", "8", "N", "X")], IDENTITY)
    given, grouped = [], monitoring.connected_components
    monkeypatch.setattr(monitoring, "connected_components", lambda links, **names: given.append(links) or grouped(links, **names))
    assert sorted(tuple(r) for r in monitoring.duplicate_identity_clusters(people).collect()) == [("a", "a", 2), ("b", "a", 2)]
    capsys.readouterr()
    given[0].explain()
    assert "Join" not in capsys.readouterr().out
