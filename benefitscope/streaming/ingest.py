"""Streaming jobs over extract lines as they land.

Every job reads the landing folder as a file stream and writes through `foreachBatch`
into Parquet tables on shared storage. Exactly-once comes from two things together:
the stream checkpoint (offsets and state) and sinks that are idempotent per line --
before appending, a micro-batch drops lines already present in its target table,
reading only the partitions (one per extract batch) that the micro-batch touches.
A micro-batch re-run after a restart therefore adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from benefitscope import config
from benefitscope.functions import date_text, is_fraud, is_label, trimmed, utc_date
from benefitscope.sources.tables import EXTRACT_SCHEMA

LINE_KEYS = ["extract_file", "line_no"]


def extract_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The landing folder as a stream of extract lines, oldest files first."""
    return (
        spark.readStream.schema(EXTRACT_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_unseen(batch: DataFrame, path: str, keys: Sequence[str], partition: str = "extract_file") -> None:
    """Append rows of `batch` whose keys are not yet in the table at `path`.

    The table is partitioned by `partition`; only the partitions named in this batch
    are read for the check (their names are one per landed file, a short list).
    Re-running the same batch appends nothing.
    """
    spark = batch.sparkSession
    names = [r[0] for r in batch.select(partition).distinct().collect()]
    if not names:
        return
    fresh = batch.dropDuplicates(list(keys))
    old = _existing(spark, path)
    if old is not None:
        fresh = fresh.join(old.where(F.col(partition).isin(names)).select(*keys), list(keys), "left_anti")
    fresh.write.mode("append").partitionBy(partition).parquet(path)


def run_to_end(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; resumes from `checkpoint` next time."""
    q = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# Exactly-once landing


def ingest_lines(spark: SparkSession, landing: str, table: str, checkpoint: str, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Land new extract lines into the raw table once each; repeated lines are dropped."""

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select(
            "extract_file",
            "line_no",
            "beneficiary_id",
            trimmed("application_status").alias("application_status"),
            "extracted_at",
        )
        append_unseen(rows, table, LINE_KEYS)

    return run_to_end(extract_stream(spark, landing, max_files_per_trigger), on_batch, checkpoint)


def landed_lines(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("extract_file", "line_no", "beneficiary_id", "application_status", "extracted_at")


# Late applications


def track_late_applications(
    spark: SparkSession,
    landing: str,
    ledger: str,
    late_table: str,
    checkpoint: str,
    late_after_days: int = 30,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Record each line's application date and lateness; late lines also go to a side table."""

    def on_batch(rows: DataFrame, _batch_id: int) -> None:
        # Each sink is idempotent on its own, so a stop between the two writes is safe.
        append_unseen(rows.where(F.col("is_late")), late_table, LINE_KEYS)
        append_unseen(rows, ledger, LINE_KEYS)

    d = date_text("application_date")
    # Chosen here, and not in each micro-batch, so that only these columns are read.
    rows = extract_stream(spark, landing, max_files_per_trigger).select(
        "extract_file",
        "line_no",
        "beneficiary_id",
        d.alias("application_date"),
        (F.date_diff(utc_date("extracted_at"), d) > late_after_days).alias("is_late"),
        "extracted_at",
    )
    return run_to_end(rows, on_batch, checkpoint)


def late_application_counts(spark: SparkSession, ledger: str) -> DataFrame:
    """Per application date: on-time and late lines, and distinct late applicants."""
    lines = spark.read.parquet(ledger).where(F.col("application_date").isNotNull())
    late = F.coalesce(F.col("is_late"), F.lit(False))
    return lines.groupBy("application_date").agg(
        F.count_if(~late).cast("bigint").alias("on_time_lines"),
        F.count_if(late).cast("bigint").alias("late_lines"),
        F.count_distinct(F.when(late, F.col("beneficiary_id"))).alias("late_applicants"),
    )


# Fraud alerts

ALERT_FRAUD = "fraud_detected"
ALERT_GENDER = "gender_mismatch"


def fraud_alert_rows(lines: DataFrame) -> DataFrame:
    """One row per line and alert type that applies to it."""
    male_reg = F.coalesce(is_label("fraud_type_detected", config.FRAUD_MALE), F.lit(False))
    not_male = ~F.coalesce(is_label("declared_gender", "Male"), F.lit(False))
    types = F.array_compact(
        F.array(
            F.when(is_fraud(), F.lit(ALERT_FRAUD)),
            F.when(male_reg & not_male, F.lit(ALERT_GENDER)),
        )
    )
    return lines.select(
        "extract_file",
        "line_no",
        F.explode(types).alias("alert_type"),
        "beneficiary_id",
        trimmed("district").alias("district"),
        "extracted_at",
    )


def raise_fraud_alerts(spark: SparkSession, landing: str, alerts: str, checkpoint: str, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Append an alert row for each arriving line with detected fraud or a gender mismatch."""

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        append_unseen(fraud_alert_rows(batch.dropDuplicates(LINE_KEYS)), alerts, [*LINE_KEYS, "alert_type"])

    return run_to_end(extract_stream(spark, landing, max_files_per_trigger), on_batch, checkpoint)


def alert_table(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts raised so far; no rows if no line has raised one yet."""
    schema = "extract_file string, line_no bigint, alert_type string, beneficiary_id string, district string, extracted_at timestamp"
    try:
        found = spark.read.parquet(alerts)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return found.select("extract_file", "line_no", "alert_type", "beneficiary_id", "district", "extracted_at")

