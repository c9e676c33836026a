"""Typed measures and predicates over applicant rows, named once for every report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitscope import config
from benefitscope.functions import (
    count_if,
    date_text,
    int_mean,
    int_text,
    is_active,
    is_dbt_failed,
    is_dbt_success,
    is_ekyc_completed,
    is_fraud,
    is_label,
    is_no,
    is_status,
    is_suspended,
    is_yes,
    norm,
    trimmed,
)


def amount() -> Column:
    """Total amount received, rupees."""
    return int_text("total_amount_received_rs")


def installments() -> Column:
    return int_text("installments_received")


def income() -> Column:
    return int_text("annual_family_income_rs")


def age() -> Column:
    return int_text("age_at_application")


def benefit() -> Column:
    return int_text("monthly_benefit_rs")


def application_date() -> Column:
    return date_text("application_date")


def n() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def total_amount(zero_if_none: bool = False) -> Column:
    s = F.sum(amount().cast("bigint"))
    return F.coalesce(s, F.lit(0).cast("bigint")) if zero_if_none else s


def mean(c: Column) -> Column:
    return F.avg(c.cast("double"))


def active_n() -> Column:
    return count_if(is_active())


def suspended_n() -> Column:
    return count_if(is_suspended())


def fraud_n() -> Column:
    return count_if(is_fraud())


def ekyc_n() -> Column:
    return count_if(is_ekyc_completed())


def dbt_n() -> Column:
    return count_if(is_dbt_success())


def dbt_failed_n() -> Column:
    return count_if(is_dbt_failed())


def grievance_n() -> Column:
    return count_if(is_yes("grievance_filed"))


def status_n(label: str) -> Column:
    return count_if(is_status(label))


def fraud_type_n(label: str) -> Column:
    return count_if(F.coalesce(is_label("fraud_type_detected", label), F.lit(False)))


def not_linked_n() -> Column:
    return count_if(is_no("aadhaar_bank_linked_npci"))


def dual_scheme_n() -> Column:
    return count_if(is_yes("also_on_farmer_scheme"))


def int_mean_col(total: str, count: str) -> Column:
    """Integer mean of a sum over a count of known values, truncated; NULL when none."""
    return int_mean(F.col(total), F.col(count))


def known_district(applicants: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Applicants joined to the district lookup on the trimmed, case-folded district.

    The lookup has one row per district of a fixed-size dimension; Catalyst broadcasts
    it from its scan statistics, so the applicant side is never shuffled for this join.
    """
    keyed = applicants.withColumn("district_key", norm("district"))
    return keyed.join(lookup, "district_key", how)


def line_division() -> Column:
    return trimmed("division")


__all__ = [
    "active_n", "age", "amount", "application_date", "benefit", "config", "dbt_failed_n", "dbt_n",
    "dual_scheme_n", "ekyc_n", "fraud_n", "fraud_type_n", "grievance_n", "income", "installments",
    "int_mean_col", "known_district", "line_division", "mean", "n", "not_linked_n", "status_n", "suspended_n", "total_amount",
]


def is_active_col() -> Column:
    """Status Active (trimmed, ignoring case)."""
    return is_active()


def is_suspended_col() -> Column:
    """Status starting with 'Suspended' (trimmed, ignoring case)."""
    return is_suspended()
