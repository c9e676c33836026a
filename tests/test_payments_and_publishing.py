"""The payment run, the transfer audit, open data, risk scores and weekly figures on small made-up rows."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from benefitscope import config, jobs, streaming
from benefitscope.operators.carry import last_before
from benefitscope.plans import open_data, risk, transfers
from benefitscope.session import new_work_dir
from benefitscope.sources.tables import EXTRACT_SCHEMA
from tests.helpers import canon


def lines(spark, *rows):
    """Extract lines from dicts; line numbers count up and other fields are NULL."""
    full = [{"extract_file": "a", "line_no": i, "extracted_at": dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)} | r for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in EXTRACT_SCHEMA) for r in full], EXTRACT_SCHEMA)


PAYABLE = {
    "application_status": "ACTIVE ", "aadhaar_bank_linked_npci": "Yes", "ekyc_status": "Completed", "fraud_type_detected": "None",
    "monthly_benefit_rs": "1500", "bank_name": "North Bank", "bank_account_masked": "XX1", "ifsc_code": "N1",
}


def test_second_payment_run_replaces_the_first(spark):
    root = new_work_dir(spark, "payments")
    first = lines(spark, PAYABLE | {"beneficiary_id": "a"}, PAYABLE | {"beneficiary_id": "b", "bank_name": "NORTH BANK"}, PAYABLE | {"beneficiary_id": "c", "bank_name": "South"})
    transfers.prepare_payments(spark, first, root)
    files = transfers.bank_files(spark, root).withColumn("file", F.input_file_name()).groupBy("bank").agg(F.count("*").alias("n"), F.count_distinct("file").alias("files"))
    assert canon(map(tuple, files.collect())) == [("NORTH BANK", 2, 1), ("SOUTH", 1, 1)]
    second = lines(spark, PAYABLE | {"beneficiary_id": "a"}, PAYABLE | {"beneficiary_id": "b", "ifsc_code": " ", "monthly_benefit_rs": "1500.00"})
    run = transfers.prepare_payments(spark, second, root)
    assert {r.beneficiary_id: (r.amount_rs, r.held_for) for r in run.collect()} == {"a": (1500, []), "b": (0, ["bad_benefit", "no_account"])}
    assert [r.beneficiary_id for r in transfers.bank_files(spark, root).collect()] == ["a"]


def test_last_before_with_a_hot_key(spark):
    """One key holds most rows, so it spans partitions, some of which have no value at all."""
    rows = [("hot", i, i if i % 150 == 0 else None) for i in range(600)] + [(f"k{i % 40}", i, i if i % 3 else None) for i in range(200)]
    found = last_before(spark.createDataFrame(rows, "k string, at int, v int"), ["k"], ["at"], ["v"], partitions=16)
    last, want = {}, []
    for k, at, v in sorted(rows):
        want.append((k, at, v, last.get(k)))
        last[k] = v if v is not None else last.get(k)
    assert canon(map(tuple, found.collect())) == canon(want)


def test_open_dataset_hides_small_groups(spark, small):
    facts, places = jobs.build_fact_table(spark, small).cache(), jobs.district_lookup(spark, small)
    for smallest in (3, 10, 10**6):
        rows = open_data.open_dataset(facts, places, smallest).collect()
        assert sum(r.applicants for r in rows) == facts.count()
        assert all(r.applicants >= smallest for r in rows if r.level != "withheld")

        # The same groups by plain counting, one level after the other.
        division = {r.district_key: r.dim_division for r in places.collect()}
        left = [
            (division[r.district.lower()], r.district, r.caste_category, r.marital_status, r.age, r.application_status, r.total_amount_received_rs)
            for r in facts.withColumn("age", open_data.age_group("age_at_application")).collect()
        ]
        want = []
        for level, hidden in (("district", 0), ("division", 1), ("programme", 2)):
            key = lambda r: (None if hidden > 1 else r[0], None if hidden else r[1], *r[2:5])
            groups = defaultdict(list)
            for r in left:
                groups[key(r)].append(r)
            want += [(level, *k, len(g), sum(r[5] == "Active" for r in g), sum(r[6] for r in g)) for k, g in groups.items() if len(g) >= smallest]
            left = [r for g in groups.values() if len(g) < smallest for r in g]
        if left:
            want.append(("withheld", *[None] * 5, len(left), None, None))
        assert canon(map(tuple, rows)) == canon(want)


def test_own_status_does_not_change_own_risk(spark):
    """Applicants with made-up declarations; two share an account."""
    people = [
        {"beneficiary_id": f"p{i}", "application_status": "Suspended due to Ineligibility" if i % 3 == 0 else "Active", "age_at_application": str(20 + i) if i % 7 else "?",
         "declared_gender": "Male" if i % 6 == 0 else "Female", "bank_account_masked": f"X{i // 2}", "ifsc_code": "B"}
        for i in range(60)
    ]
    scores = lambda rows: {r.beneficiary_id: r.suspension_risk for r in risk.suspension_risk(risk.labelled_applicants(lines(spark, *rows), 3), 3).collect()}
    before = scores(people)
    after = scores([people[0] | {"application_status": "Active"}, *people[1:]])
    assert len(before) == 60 and all(0 <= x <= 1 for x in before.values())
    assert abs(before["p0"] - after["p0"]) < 1e-9
    assert Counter(abs(before[p] - after[p]) > 1e-9 for p in before)[True] > 0
    assert scores(people[:1]) == {"p0": 0.5}


def test_declared_features_are_put_together_once(spark):
    """An applicant with made-up declarations: the written table has one vector, not a column for each feature."""
    labelled = risk.labelled_applicants(lines(spark, {"beneficiary_id": "a", "application_status": "Active", "age_at_application": str(config.MAX_AGE), "annual_family_income_rs": str(config.MAX_INCOME), "declared_gender": "Female"}))
    assert sorted(labelled.columns) == ["beneficiary_id", "declared", "fold", "label", "others"]
    found = dict(zip(risk.declared_features(), labelled.first()["declared"].toArray()))
    assert found["age"] == found["income"] == 1 and sum(found.values()) == 3


def test_weeks_are_published_once_when_they_close(spark):
    """Week of Monday 1 July 2024; it closes on 22 July at midnight."""
    at = lambda day, hour=2, month=7: dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)
    own = {"beneficiary_id": "a", "application_date": "2024-07-03", "district": "x "}
    root = new_work_dir(spark, "weekly")
    places = spark.createDataFrame([("x", "X")], "district_key string, dim_district string")
    published = []
    waves = [
        [own | {"extracted_at": at(8), "line_no": 1}, own | {"extracted_at": at(8), "line_no": 1}, own | {"extracted_at": at(8), "line_no": 2, "district": " "}],
        # A copy of an earlier line, another applicant on the same day, and the last moment before the closing.
        [own | {"extracted_at": at(8), "line_no": 1}, own | {"extracted_at": at(8, 3), "line_no": 3, "beneficiary_id": "b"}, own | {"extracted_at": at(21, 23), "line_no": 4, "beneficiary_id": None}],
        # A line without a date closes the week; one that comes now is late.
        [own | {"extracted_at": at(22, 0), "line_no": 5, "application_date": "soon"}, own | {"extracted_at": at(22, 0), "line_no": 6}],
        [own | {"extracted_at": at(23), "line_no": 7}, own | {"extracted_at": at(23), "line_no": 8, "application_date": "17/07/2024"}],
    ]
    for wave in waves:
        lines(spark, *wave).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        streaming.publish_weekly_applications(spark, f"{root}/landing", places, f"{root}/weeks", f"{root}/checkpoint")
        published.append(canon(map(tuple, streaming.published_weeks(spark, f"{root}/weeks").collect())))
    week = canon([(dt.date(2024, 7, 1), "X", 3, 2), (dt.date(2024, 7, 1), None, 1, 1)])
    assert published == [[], [], week, week]
