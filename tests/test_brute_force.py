"""Queries without a SQL statement, checked against brute-force Python on the small tables
or on rows built here."""

import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from benefitscope import jobs
from benefitscope.operators.latest import current_applicants
from benefitscope.plans import monitoring, stats, warehouse
from benefitscope.sources import read_extract
from benefitscope.sources.tables import EXTRACT_COLUMNS


def int_or_none(s):
    """Optionally signed ASCII digits within the 32-bit range, padding ignored."""
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def known(v):
    """Not missing; pandas turns a missing number into NaN."""
    return v is not None and not (isinstance(v, float) and math.isnan(v))


@pytest.fixture(scope="module")
def applicants_pd(spark, small):
    return current_applicants(read_extract(spark, small)).toPandas()


def test_correlation_matches_numpy(spark, small, applicants_pd):
    got = {(r.var_a, r.var_b): (r.correlation, r.n_pairs) for r in jobs.correlation_matrix(spark, small).collect()}
    cols = {
        "age": "age_at_application",
        "income": "annual_family_income_rs",
        "benefit": "monthly_benefit_rs",
        "installments": "installments_received",
        "amount": "total_amount_received_rs",
    }
    vals = {k: applicants_pd[c].map(int_or_none) for k, c in cols.items()}
    order = list(cols)
    assert len(got) == 10
    for i, a in enumerate(order):
        for b in order[:i]:
            mask = vals[a].notna() & vals[b].notna()
            x, y = vals[a][mask].astype(float), vals[b][mask].astype(float)
            corr, n = got[(a, b)]
            assert n == mask.sum()
            expected = np.corrcoef(x, y)[0, 1] if x.std() > 0 and y.std() > 0 else None
            if expected is None:
                assert corr is None
            else:
                assert math.isclose(corr, expected, rel_tol=1e-9, abs_tol=1e-12)


def test_income_histogram_matches_numpy(spark, small, applicants_pd):
    got = jobs.income_histogram_by_area(spark, small).collect()
    area = applicants_pd["area_type"].map(lambda s: None if s is None else ({"urban": "Urban", "rural": "Rural"}.get(s.strip(" ").lower(), s.strip(" "))))
    inc = applicants_pd["annual_family_income_rs"].map(int_or_none)
    by_area = defaultdict(list)
    for a, v in zip(area, inc):
        if known(v):
            by_area[a].append(v)
    assert {r.area_type for r in got} == set(by_area)
    for a, values in by_area.items():
        lo, hi = min(values), max(values)
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        counts, _ = np.histogram(values, bins=30, range=(lo, hi))
        rows = sorted((r for r in got if r.area_type == a), key=lambda r: r.bin)
        assert [r["count"] for r in rows] == list(counts)
        assert {r["group_size"] for r in rows} == {len(values)}, (a, {r["group_size"] for r in rows}, len(values))


def test_approx_distinct_within_bound(spark, small):
    raw = read_extract(spark, small)
    lookup = jobs.district_lookup(spark, small)
    got = {r.district: r.approx_applicants for r in monitoring.approx_distinct_applicants_by_district(raw, lookup).collect()}
    keyed = raw.where(F.col("beneficiary_id").isNotNull()).withColumn("k", F.lower(F.trim("district")))
    exact_df = keyed.join(lookup.select(F.col("district_key").alias("k"), "dim_district"), "k", "left").groupBy(
        F.coalesce("dim_district", F.trim("district")).alias("district")
    ).agg(F.count_distinct("beneficiary_id").alias("n"))
    exact = {r.district: r.n for r in exact_df.collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        bound = 0.05 if n >= 1000 else 0.10
        assert abs(got[d] - n) <= bound * n + 1e-9, (d, got[d], n)


def test_approx_quantiles_rank_error(spark, small, applicants_pd):
    got = jobs.approx_income_quantiles_by_division(spark, small).collect()
    div = applicants_pd["division"].map(lambda s: None if s is None else s.strip(" "))
    inc = applicants_pd["annual_family_income_rs"].map(int_or_none)
    groups = defaultdict(list)
    for d, v in zip(div, inc):
        if known(v):
            groups[d].append(v)
    assert len(got) == 5 * len(groups)
    for r in got:
        values = sorted(groups[r.division])
        n = len(values)
        assert r.n == n and r.approx_income in values
        # Acceptable when some rank of that value (ties give a range) is within 0.01 n of p n.
        lo_rank = sum(v < r.approx_income for v in values) + 1
        hi_rank = sum(v <= r.approx_income for v in values)
        target = r.p * n
        assert lo_rank - 0.01 * n - 1 <= target <= hi_rank + 0.01 * n + 1


def test_identity_clusters_match_union_find(spark, small, applicants_pd):
    got = {r.beneficiary_id: (r.cluster_id, r.cluster_size) for r in jobs.duplicate_identity_clusters(spark, small).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def clean(v):
        return None if v is None or v.strip(" ") == "" else v.strip(" ")

    groups = defaultdict(list)
    for r in applicants_pd.itertuples():
        a, y, acc = clean(r.aadhaar_number_masked), clean(r.birth_year_approx), clean(r.bank_account_masked)
        ifsc, dist = clean(r.ifsc_code), clean(r.district)
        if a and y and acc:
            groups[("P", a, y, acc)].append(r.beneficiary_id)
        if acc and ifsc and dist:
            groups[("A", acc, ifsc.lower(), dist.lower())].append(r.beneficiary_id)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    comps = defaultdict(list)
    for node in parent:
        comps[find(node)].append(node)
    expected = {}
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                expected[m] = (min(members), len(members))
    assert got == expected


def test_identity_clusters_chain_through_both_links(spark):
    from benefitscope.operators.components import connected_components

    # a-b share one group, b-c another, d alone: a, b and c form one component.
    rows = [("a", "g1"), ("b", "g1"), ("b", "g2"), ("c", "g2"), ("d", "g3")]
    labels = {r.node: r.label for r in connected_components(spark.createDataFrame(rows, "node string, group string")).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "d"}


def test_hot_groups_are_salted_without_changing_components(spark):
    from benefitscope.operators.components import connected_components

    # A made-up group of 50 members, which spreads over all salts, plus a chain into it.
    rows = [(f"n{i:03d}", "hot") for i in range(50)] + [("n049", "g1"), ("x1", "g1"), ("x1", "g2"), ("x2", "g2"), ("y", "g3")]
    df = spark.createDataFrame(rows, "node string, group string")
    labels = {r.node: r.label for r in connected_components(df).collect()}
    assert labels == {n: "n000" for n in [*(f"n{i:03d}" for i in range(50)), "x1", "x2"]} | {"y": "y"}


def made_up_lines(spark):
    """Extract lines invented for the rule checks; the first is clean."""
    base = {
        "beneficiary_id": "B1", "application_id": "A1", "application_date": "2024-07-10", "application_mode": "Mobile App",
        "district": "Navapur", "division": "Sagarmala", "area_type": "Urban", "taluka_ward_anganwadi": "Ward 1",
        "declared_gender": "Female", "age_at_application": "30", "birth_year_approx": "1994", "marital_status": "Married",
        "caste_category": "OBC", "annual_family_income_rs": "100000", "ration_card_type": "Orange (Priority Household)",
        "family_member_govt_employee": "No", "income_tax_payer_in_family": "No", "also_on_farmer_scheme": "No",
        "domicile_proof_type": "Ration Card", "income_proof_submitted": "Income Certificate", "declaration_submitted": "Yes",
        "aadhaar_number_masked": "XXXX-XXXX-0001", "bank_name": "Bank", "bank_account_masked": "XXXX0001",
        "ifsc_code": "ABCD0000001", "aadhaar_bank_linked_npci": "Yes", "ekyc_status": "Completed", "application_status": "Active",
        "suspension_rejection_reason": None, "fraud_type_detected": "None", "monthly_benefit_rs": "1500",
        "installments_received": "10", "total_amount_received_rs": "15000", "dbt_transfer_status": "Credited Successfully",
        "first_payment_date": "2024-08-20", "grievance_filed": "", "grievance_type": None,
    }
    variants = [
        {},
        {"application_id": " "},
        {"application_date": "2024/13/01"},
        {"age_at_application": "4O"},
        {"district": "Nowhere"},
        {"taluka_ward_anganwadi": "x" * 101},
        {"area_type": "Semi-Urban"},
        {"age_at_application": "66"},
        {"annual_family_income_rs": "-5"},
        {"monthly_benefit_rs": "1000"},
        {"fraud_type_detected": "male registrant", "declared_gender": "Female"},
        {"ekyc_status": "Pending"},
        {"application_status": "PENDING APPROVAL", "installments_received": "1"},
        {"beneficiary_id": "B100"},
        {"grievance_filed": "N"},
    ]
    rows = []
    for i, v in enumerate(variants):
        r = dict(base, **v)
        if "beneficiary_id" not in v:
            r["beneficiary_id"] = f"B{100 + i}"
        rows.append(tuple(r[c] for c in EXTRACT_COLUMNS) + ("f1.csv", i + 2))
    # The same line landed twice.
    rows.append(rows[0])
    schema = ", ".join(f"{c} string" for c in EXTRACT_COLUMNS) + ", extract_file string, line_no long"
    return spark.createDataFrame(rows, schema).withColumn("extracted_at", F.current_timestamp())


def test_staged_csv_round_trip(spark, small):
    counts = jobs.stage_extract_csv(spark, small)
    raw = read_extract(spark, small)
    per_file = {r.extract_file: r["count"] for r in raw.groupBy("extract_file").count().collect()}
    got = {r.extract_file: (r.lines_read, r.malformed_lines, r.staged_rows) for r in counts.collect()}
    assert got == {f: (n, 0, n) for f, n in per_file.items()}


def test_typed_read_round_trip(spark, small):
    typed = jobs.read_typed_extract(spark, small)
    raw = read_extract(spark, small).dropDuplicates(["extract_file", "line_no"])
    assert typed.count() == raw.count()
    joined = typed.alias("t").join(raw.alias("r"), ["extract_file", "line_no"])
    sample = joined.select("r.age_at_application", "t.age_at_application", "r.district", "t.district").collect()
    for r in sample:
        assert r[1] == int_or_none(r[0]) if int_or_none(r[0]) is not None and abs(int_or_none(r[0])) < 32768 else r[1] is None
        raw_d = None if r[2] is None or r[2].strip(" ") == "" else r[2].strip(" ")
        assert r[3] == raw_d


def test_published_views_are_queryable(spark, small):
    sizes = {r.view_name: r.row_count for r in jobs.publish_reporting_views(spark, small).collect()}
    assert len(sizes) == 8
    for name, n in sizes.items():
        assert spark.sql(f"SELECT count(*) FROM {name}").collect()[0][0] == n
    assert sizes["district_kpis"] == jobs.district_kpis(spark, small).count()


def test_record_ids_consecutive(spark, small):
    ids = jobs.assign_record_ids(spark, small)
    n = ids.count()
    agg = ids.agg(F.min("record_id"), F.max("record_id"), F.count_distinct("record_id")).collect()[0]
    assert (agg[0], agg[1], agg[2]) == (1, n, n)
    ordered = [r.beneficiary_id for r in ids.orderBy("record_id").collect()]
    assert ordered == sorted(ordered, key=lambda s: s.encode("utf-8"))


def test_upsert_replay_and_resume(spark, small, tmp_path):
    raw = read_extract(spark, small)
    whole = warehouse.upsert_extract(spark, raw, str(tmp_path / "a"), None)
    stepwise = warehouse.upsert_extract(spark, raw, str(tmp_path / "b"), 10)
    again = warehouse.upsert_extract(spark, raw, str(tmp_path / "b"), 10)
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(whole) == key(stepwise) == key(again)
    assert whole.count() == raw.where("beneficiary_id IS NOT NULL").select("beneficiary_id").distinct().count()


def test_batch_plans_stay_in_the_jvm(spark, small):
    for name in ["district_kpis", "division_scorecard", "fraud_loss_breakdown", "correlation_matrix", "age_histogram", "ekyc_rollup"]:
        plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_results_do_not_depend_on_partitioning(spark, small):
    raw = read_extract(spark, small)
    a = stats.headline_kpis(current_applicants(raw)).collect()
    b = stats.headline_kpis(current_applicants(raw.repartition(13))).collect()
    assert a == b


def py_date(s):
    """yyyy-MM-dd, dd-MM-yyyy or dd/MM/yyyy (two-digit day and month), else None."""
    import datetime as dt

    if s is None:
        return None
    t = s.strip(" ")
    for rx, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}-\d{2}-\d{4}", "%d-%m-%Y"), (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y")):
        if re.fullmatch(rx, t, flags=re.ASCII):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


def test_typed_read_every_column(spark, small):
    typed = {(r.extract_file, r.line_no): r for r in jobs.read_typed_extract(spark, small).collect()}
    raw = read_extract(spark, small).dropDuplicates(["extract_file", "line_no"]).collect()
    assert len(typed) == len(raw)

    def num(s, bits):
        v = int_or_none(s)
        return v if v is not None and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None

    for r in raw:
        t = typed[(r.extract_file, r.line_no)]
        for c in EXTRACT_COLUMNS:
            v = r[c]
            if c in ("age_at_application", "birth_year_approx", "monthly_benefit_rs", "installments_received"):
                want = num(v, 16)
            elif c in ("annual_family_income_rs", "total_amount_received_rs"):
                want = num(v, 32)
            elif c in ("application_date", "first_payment_date"):
                want = py_date(v)
            else:
                want = None if v is None or v.strip(" ") == "" else v.strip(" ")
            assert t[c] == want, (c, v, t[c])
