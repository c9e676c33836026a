"""Unique keys, required fields and references of the landed tables, with their violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitscope.functions import int_text, norm, trimmed
from benefitscope.operators.latest import distinct_lines
from benefitscope.plans import dimensions

#: Fields that may be unknown while a year is still running.
OPTIONAL = ("actual_spent_cr_rs", "utilisation_pct")


def _rule(table: str, column: str, rule: str, violations: Column) -> Column:
    names = (F.lit(v).alias(n) for v, n in ((table, "table_name"), (column, "column_name"), (rule, "rule")))
    return F.struct(*names, violations.cast("bigint").alias("violations"))


def _required(table: str, rows: DataFrame) -> DataFrame:
    """Rows with a NULL or blank value, for each column that must have one."""
    columns = [c for c in rows.columns if c not in OPTIONAL]
    counts = rows.agg(*(F.count_if(F.coalesce(trimmed(c), F.lit("")) == "").alias(c) for c in columns))
    return counts.select(F.inline(F.array(*(_rule(table, c, "required", F.col(c)) for c in columns))))


def _count(table: str, column: str, rule: str, bad: DataFrame) -> DataFrame:
    return bad.agg(F.count(F.lit(1)).alias("bad")).select(F.inline(F.array(_rule(table, column, rule, F.col("bad")))))


def _repeated(rows: DataFrame, value: Column) -> DataFrame:
    """The values that stand on more than one row."""
    return rows.select(value.alias("value")).where(F.col("value").cast("string") != "").groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def table_constraints(extract: DataFrame, districts: DataFrame, installments: DataFrame, budgets: DataFrame) -> DataFrame:
    """One row per constraint with the number of its violations, 0 included.

    Text compares trimmed and ignoring case. An application id may come with many lines of one
    applicant, but not with several applicants. A NULL, blank or invalid value violates a
    reference.
    """
    applications = extract.where(F.col("beneficiary_id").isNotNull()).select(norm("application_id").alias("value"), "beneficiary_id").where("value != ''")
    owners = applications.groupBy("value").agg(F.min("beneficiary_id").alias("a"), F.max("beneficiary_id").alias("b"))
    lines = distinct_lines(extract).select(norm("district").alias("district_key"))
    known = districts.select(norm("district").alias("district_key")).where("district_key != ''").distinct()
    years = dimensions.clean_installment_schedule(installments).select(F.lower("fiscal_year").alias("year"))
    parts = [
        _required("district_summary", districts),
        _required("installment_schedule", installments),
        _required("budget_allocation", budgets),
        _count("district_summary", "district", "unique", _repeated(districts, norm("district"))),
        _count("budget_allocation", "fiscal_year", "unique", _repeated(budgets, norm("fiscal_year"))),
        _count("installment_schedule", "installment_no", "unique", _repeated(installments, int_text("installment_no"))),
        _count("applications_raw", "application_id", "unique", owners.where("a < b")),
        _count("installment_schedule", "credit_date", "reference", years.join(budgets.select(norm("fiscal_year").alias("year")), "year", "left_anti")),
        _count("applications_raw", "district", "reference", lines.join(known, "district_key", "left_anti")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
