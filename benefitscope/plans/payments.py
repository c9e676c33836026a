"""Payment reconciliation and service follow-up.

Each applicant's total received should equal its monthly benefit times the installments
received, and an applicant also paid by the second scheme should get the reduced
benefit. Grievances and the wait for a first payment show how applicants are served.
Every report is one grouped aggregate over current applicants (the latency report first
counts applicants per day value, so its quartiles run over a small frame).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benefitscope.functions import (
    blank_to_null,
    count_if,
    date_text,
    is_active,
    is_dbt_failed,
    is_suspended,
    is_yes,
    known_date,
    pct,
    trimmed,
)
from benefitscope.plans import common as c

FULL_BENEFIT = 1500
REDUCED_BENEFIT = 500


def _district(applicants: DataFrame, lookup: DataFrame) -> DataFrame:
    keyed = c.known_district(applicants, lookup.select("district_key", "dim_district"), "left")
    return keyed.withColumn("_district", F.coalesce(F.col("dim_district"), trimmed("district")))


def payment_mismatch_report(applicants: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per district: applicants whose amount received differs from benefit x installments."""
    amount = c.amount().cast("bigint")
    expected = c.benefit().cast("bigint") * c.installments().cast("bigint")
    diff = amount - expected
    checked = _district(applicants, lookup).where(amount.isNotNull() & expected.isNotNull())
    per = checked.groupBy(F.col("_district").alias("district")).agg(
        c.n().alias("applicants_checked"),
        count_if(diff != 0).alias("mismatched"),
        count_if(diff > 0).alias("overpaid"),
        count_if(diff < 0).alias("underpaid"),
        F.coalesce(F.sum(F.when(diff > 0, diff)), F.lit(0)).cast("bigint").alias("excess_rs"),
        F.coalesce(F.sum(F.when(diff < 0, -diff)), F.lit(0)).cast("bigint").alias("shortfall_rs"),
    )
    return per.withColumn("mismatch_rate_pct", pct("mismatched", "applicants_checked", 2))


def dual_scheme_overpayment(applicants: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per district: applicants on both schemes still paid the full benefit, and the excess paid."""
    dual = _district(applicants, lookup).where(is_yes("also_on_farmer_scheme"))
    full = c.benefit() == FULL_BENEFIT
    excess = F.when(full, (c.benefit() - REDUCED_BENEFIT).cast("bigint") * c.installments().cast("bigint"))
    per = dual.groupBy(F.col("_district").alias("district")).agg(
        c.n().alias("dual_enrolled"),
        count_if(F.coalesce(full, F.lit(False))).alias("paid_full_benefit"),
        F.coalesce(F.sum(excess), F.lit(0)).cast("bigint").alias("overpaid_rs"),
    )
    return per.withColumn("paid_full_pct", pct("paid_full_benefit", "dual_enrolled", 2))


def grievance_type_breakdown(applicants: DataFrame) -> DataFrame:
    """Applicants with a filed grievance per grievance type, with their status and transfer state."""
    filed = applicants.where(is_yes("grievance_filed"))
    per = filed.groupBy(blank_to_null("grievance_type").alias("grievance_type")).agg(
        c.n().alias("applicants"),
        count_if(is_active()).alias("active"),
        count_if(is_suspended()).alias("suspended"),
        count_if(is_dbt_failed()).alias("transfer_failed"),
    )
    total = F.sum("applicants").over(Window.partitionBy())
    return per.withColumn("pct_of_grievances", pct("applicants", total, 2))


def payment_latency_by_division(applicants: DataFrame) -> DataFrame:
    """Days from application to first payment per division: count, mean, quartiles, longest."""
    days = F.date_diff(known_date("first_payment_date"), date_text("application_date"))
    paid = applicants.select(trimmed("division").alias("division"), days.alias("days")).where(F.col("days").isNotNull())
    # Count per (division, days) first: the quartiles then run over distinct day counts.
    freq = paid.groupBy("division", "days").agg(F.count(F.lit(1)).alias("_f"))
    return freq.groupBy("division").agg(
        F.sum("_f").cast("bigint").alias("paid_applicants"),
        (F.sum(F.col("days") * F.col("_f")) / F.sum("_f")).alias("mean_days"),
        F.percentile("days", [0.25, 0.5, 0.75], F.col("_f")).alias("_q"),
        F.max("days").alias("max_days"),
    ).select(
        "division",
        "paid_applicants",
        "mean_days",
        F.col("_q")[0].alias("q1_days"),
        F.col("_q")[1].alias("median_days"),
        F.col("_q")[2].alias("q3_days"),
        F.col("max_days").cast("int").alias("max_days"),
    )
