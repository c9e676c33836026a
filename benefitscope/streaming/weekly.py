"""Each week's applications, published once when the week is closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from benefitscope.functions import blank_to_null, date_text, norm
from benefitscope.operators.intervals import DAY_MICROS
from benefitscope.streaming.ingest import LINE_KEYS, extract_stream, run_to_end
from benefitscope.streaming.snapshots import add_snapshot, latest_snapshot

WEEKLY = "week_start date, district string, lines bigint, applicants bigint"
OPEN = "extract_file string, line_no bigint, beneficiary_id string, district string, week_start date, seen bigint"


def weekly_lines(lines: DataFrame, districts: DataFrame) -> DataFrame:
    """Each line with the Monday of its week, its district as spelled in `districts`, and when it was extracted."""
    spelled = districts.select("district_key", "dim_district")
    placed = lines.withColumn("district_key", norm("district")).join(spelled, "district_key", "left")
    place, week = F.coalesce("dim_district", blank_to_null("district")), F.trunc(date_text("application_date"), "week")
    return placed.select(*LINE_KEYS, "beneficiary_id", place.alias("district"), week.alias("week_start"), F.unix_micros("extracted_at").alias("seen"))


def _closing(open_days: int) -> Column:
    """When a week closes, in microseconds: at midnight UTC, `open_days` after its Sunday has ended."""
    return (F.unix_date("week_start") + 7 + open_days) * F.lit(DAY_MICROS)


def publish_weekly_applications(
    spark: SparkSession, landing: str, districts: DataFrame, table: str, checkpoint: str, open_days: int = 14, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Appends the weeks closed by newly landed lines to `table`, then stops; goes on from `checkpoint` next time.

    Files must land in order of extraction, or be read in one micro-batch. The newest line tells the
    time. Lines of weeks that it closes are counted at once; only those of open weeks are kept for
    the next micro-batch, in the folder `<table>_open`.
    """
    kept = f"{table}_open"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.unionByName(latest_snapshot(spark, kept, OPEN, before=batch_id))
        now = lines.agg(F.max("seen")).first()[0]
        if now is None:
            return
        in_time = lines.where(F.col("seen") < _closing(open_days))
        once = in_time.where(_closing(open_days) <= now).dropDuplicates(LINE_KEYS)
        per_applicant = once.groupBy("week_start", "district", "beneficiary_id").agg(F.count("*").alias("lines"))
        weekly = per_applicant.groupBy("week_start", "district").agg(F.sum("lines").alias("lines"), F.count("beneficiary_id").alias("applicants"))
        # A week closes in one micro-batch. One that is there already is from a stopped attempt.
        done = published_weeks(spark, table).select("week_start").distinct()
        weekly.join(done, "week_start", "left_anti").coalesce(1).write.mode("append").parquet(table)
        # A row without a week keeps the time.
        time = spark.range(1).select(F.lit(now).alias("seen"))
        still_open = in_time.where(_closing(open_days) > now).dropDuplicates(LINE_KEYS)
        add_snapshot(still_open.unionByName(time, allowMissingColumns=True), kept, batch_id)

    return run_to_end(weekly_lines(extract_stream(spark, landing, max_files_per_trigger), districts), on_batch, checkpoint)


def published_weeks(spark: SparkSession, table: str) -> DataFrame:
    """All weeks published so far."""
    try:
        return spark.read.schema(WEEKLY).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], WEEKLY)
