"""Readers for the landed tables: the applicant extract and the three dimensions.

Every business field of these tables is text, exactly as the source CSV carried it;
the jobs type them. Readers only name columns, so Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 37 business columns of the applicant extract, in source order.
EXTRACT_COLUMNS = [
    "beneficiary_id",
    "application_id",
    "application_date",
    "application_mode",
    "district",
    "division",
    "area_type",
    "taluka_ward_anganwadi",
    "declared_gender",
    "age_at_application",
    "birth_year_approx",
    "marital_status",
    "caste_category",
    "annual_family_income_rs",
    "ration_card_type",
    "family_member_govt_employee",
    "income_tax_payer_in_family",
    "also_on_farmer_scheme",
    "domicile_proof_type",
    "income_proof_submitted",
    "declaration_submitted",
    "aadhaar_number_masked",
    "bank_name",
    "bank_account_masked",
    "ifsc_code",
    "aadhaar_bank_linked_npci",
    "ekyc_status",
    "application_status",
    "suspension_rejection_reason",
    "fraud_type_detected",
    "monthly_benefit_rs",
    "installments_received",
    "total_amount_received_rs",
    "dbt_transfer_status",
    "first_payment_date",
    "grievance_filed",
    "grievance_type",
]

# Landing columns added to every extract line.
LANDING_COLUMNS = ["extract_file", "line_no", "extracted_at"]

EXTRACT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in EXTRACT_COLUMNS]
    + [
        T.StructField("extract_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

DISTRICT_COLUMNS = [
    "district",
    "division",
    "approx_urban_pct",
    "fraud_risk_score",
    "total_applications",
    "active",
    "suspended_ineligible",
    "suspended_pending",
    "pending_approval",
    "male_fraud_cases",
    "govt_emp_cases",
    "dual_scheme",
    "total_disbursed_rs",
    "estimated_real_beneficiaries",
]
INSTALLMENT_COLUMNS = [
    "installment_no",
    "credit_date",
    "period_covered",
    "amount_per_beneficiary_rs",
    "beneficiaries_paid",
    "notes",
    "total_disbursed_cr_rs",
    "cumulative_disbursed_cr_rs",
]
BUDGET_COLUMNS = [
    "fiscal_year",
    "budget_allocated_cr_rs",
    "actual_spent_cr_rs",
    "utilisation_pct",
    "avg_active_beneficiaries_cr",
    "months_operational",
    "installments_released",
    "key_events",
]

TABLES = ["applications_raw", "district_summary", "installment_schedule", "budget_allocation"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table, stored as `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(base_dir, name))


def read_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "applications_raw")


def read_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "district_summary")


def read_installments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "installment_schedule")


def read_budgets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "budget_allocation")
