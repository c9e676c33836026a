"""Typing of the three dimension tables and the district lookup used by the reports.

The dimensions are fixed-size (36 districts, 17 installments, a few budget years),
so joins against them are planned by Catalyst as broadcast hash joins from the scan's
size statistics; nothing here is sized by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benefitscope.functions import (
    blank_to_null,
    decimal_text,
    fiscal_year,
    int_text,
    iso_date_text,
    norm,
    percent_text,
    round_half_up,
    trimmed,
    whole_number_text,
)


def district_score(c: str) -> F.Column:
    """A risk score such as '1.35' rounded half away from zero to one place."""
    return round_half_up(decimal_text(c, 12, 4), 1, 3)


def clean_district_summary(raw: DataFrame) -> DataFrame:
    """Type the district dimension and number the districts by trimmed name.

    The numbering is a window over 36 rows; the table never grows.
    """
    typed = raw.select(
        trimmed("district").alias("district"),
        trimmed("division").alias("division"),
        percent_text("approx_urban_pct").alias("approx_urban_pct"),
        district_score("fraud_risk_score").alias("fraud_risk_score"),
        int_text("total_applications").alias("total_applications"),
        int_text("active").alias("active"),
        int_text("suspended_ineligible").alias("suspended_ineligible"),
        int_text("suspended_pending").alias("suspended_pending"),
        int_text("pending_approval").alias("pending_approval"),
        int_text("male_fraud_cases", "smallint").alias("male_fraud_cases"),
        int_text("govt_emp_cases", "smallint").alias("govt_emp_cases"),
        int_text("dual_scheme").alias("dual_scheme"),
        int_text("total_disbursed_rs", "bigint").alias("total_disbursed_rs"),
        F.col("estimated_real_beneficiaries"),
    )
    ids = F.row_number().over(Window.orderBy(F.col("district").asc_nulls_last()))
    return typed.select(ids.cast("int").alias("district_id"), *typed.columns)


def repeated_districts(raw: DataFrame) -> DataFrame:
    """District names that occur more than once, compared trimmed and ignoring case."""
    return (
        raw.groupBy(norm("district").alias("district_key"))
        .agg(F.count("*").alias("rows"), F.min(trimmed("district")).alias("district"))
        .where("rows > 1")
    )


def district_lookup(raw: DataFrame) -> DataFrame:
    """Join key (trimmed, lower-cased district) to the dimension's attributes.

    One row per key even if the dimension spells a district twice.
    """
    return (
        raw.where(F.col("district").isNotNull())
        .groupBy(norm("district").alias("district_key"))
        .agg(
            F.min(trimmed("district")).alias("dim_district"),
            F.min(trimmed("division")).alias("dim_division"),
            F.min(percent_text("approx_urban_pct")).alias("approx_urban_pct"),
            F.min(district_score("fraud_risk_score")).alias("fraud_risk_score"),
            F.min("estimated_real_beneficiaries").alias("estimated_real_beneficiaries"),
            F.min(int_text("total_applications")).alias("reported_applications"),
            F.min(int_text("active")).alias("reported_active"),
        )
    )


def with_district_key(df: DataFrame) -> DataFrame:
    return df.withColumn("district_key", norm("district"))


def clean_installment_schedule(raw: DataFrame) -> DataFrame:
    """Type the installment schedule and label each credit with its fiscal year."""
    credit = iso_date_text("credit_date")
    return raw.select(
        int_text("installment_no", "smallint").alias("installment_no"),
        credit.alias("credit_date"),
        trimmed("period_covered").alias("period_covered"),
        int_text("amount_per_beneficiary_rs", "smallint").alias("amount_per_beneficiary_rs"),
        int_text("beneficiaries_paid").alias("beneficiaries_paid"),
        trimmed("notes").alias("notes"),
        decimal_text("total_disbursed_cr_rs", 8, 2).alias("total_disbursed_cr_rs"),
        decimal_text("cumulative_disbursed_cr_rs", 10, 2).alias("cumulative_disbursed_cr_rs"),
        fiscal_year(credit).alias("fiscal_year"),
    )


def clean_budget_allocation(raw: DataFrame) -> DataFrame:
    """Type the yearly budget rows; whole numbers may carry a zero fraction."""
    typed = raw.select(
        trimmed("fiscal_year").alias("fiscal_year"),
        whole_number_text("budget_allocated_cr_rs").alias("budget_allocated_cr_rs"),
        whole_number_text("actual_spent_cr_rs").alias("actual_spent_cr_rs"),
        decimal_text(blank_to_null("utilisation_pct"), 5, 1).alias("utilisation_pct"),
        decimal_text("avg_active_beneficiaries_cr", 4, 2).alias("avg_active_beneficiaries_cr"),
        int_text("months_operational", "smallint").alias("months_operational"),
        F.col("installments_released"),
        F.col("key_events"),
    )
    ids = F.row_number().over(Window.orderBy(F.col("fiscal_year").asc_nulls_last()))
    return typed.select(ids.cast("int").alias("budget_id"), *typed.columns)


def installments_without_budget(installments: DataFrame, budgets: DataFrame) -> DataFrame:
    """Typed installments whose fiscal year has no budget row."""
    return installments.join(budgets.select("fiscal_year"), "fiscal_year", "left_anti")
