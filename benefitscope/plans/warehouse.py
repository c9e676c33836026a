"""The applicant warehouse table: one row per applicant in its latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitscope.functions import int_text, trimmed
from benefitscope.operators.latest import ORDER_COLUMNS
from benefitscope.operators.upsert import merge_all

WAREHOUSE_COLUMNS = [
    "beneficiary_id",
    "extract_file",
    "line_no",
    "extracted_at",
    "application_status",
    "ekyc_status",
    "installments_received",
    "versions",
]


def warehouse_row(lines: DataFrame) -> DataFrame:
    """Warehouse columns of landed lines."""
    return lines.select(
        "beneficiary_id",
        "extract_file",
        "line_no",
        "extracted_at",
        trimmed("application_status").alias("application_status"),
        trimmed("ekyc_status").alias("ekyc_status"),
        int_text("installments_received").alias("installments_received"),
    )


def upsert_extract(spark: SparkSession, extract: DataFrame, state: str, batches_per_commit: int | None = None) -> DataFrame:
    """Apply all pending extract batches to the warehouse at `state`; return the table."""
    table = merge_all(
        spark,
        extract,
        state,
        batches_per_commit,
        key="beneficiary_id",
        order=ORDER_COLUMNS,
        project=warehouse_row,
    )
    return table.select(*WAREHOUSE_COLUMNS).withColumn("versions", F.col("versions").cast("bigint"))
