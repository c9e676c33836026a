"""Jobs deal a longer table to more tasks, so that no task sorts more than it can hold."""

import pytest

from benefitscope import jobs, session
from benefitscope.sources import tables
from tests.test_payments_and_publishing import PAYABLE, lines


@pytest.fixture
def folder(spark, tmp_path):
    """The landed tables, with 300 made-up applicants."""
    applicant = PAYABLE | {"application_id": "1", "application_date": "2024-07-03", "district": "x"}
    lines(spark, *[applicant | {"beneficiary_id": f"b{i}"} for i in range(300)]).write.parquet(f"{tmp_path}/applications_raw.parquet")
    others = {"district_summary": ("x", tables.DISTRICT_COLUMNS), "installment_schedule": ("1", tables.INSTALLMENT_COLUMNS), "budget_allocation": ("2024-25", tables.BUDGET_COLUMNS)}
    for name, (key, columns) in others.items():
        spark.createDataFrame([(key, *["1"] * (len(columns) - 1))], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.fixture
def short_tasks(spark, monkeypatch):
    """Tasks for 10 rows, each with a file of its own in the table that a job writes."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_fact_table(spark, folder, short_tasks):
    assert len(jobs.build_fact_table(spark, folder).inputFiles()) > short_tasks
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == short_tasks
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_reporting_tables(spark, folder, short_tasks):
    jobs.publish_reporting_views(spark, folder)
    assert len(spark.table("fraud_case_register").inputFiles()) > short_tasks


def test_payment_run(spark, folder, short_tasks):
    assert len(jobs.installment_payment_run(spark, folder).inputFiles()) > short_tasks
