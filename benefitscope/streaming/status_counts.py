"""Live applicant counts per district and status while corrections arrive.

Each micro-batch adds the latest line of each of its applicants to a table of applicants'
lines, and looks up there what the same applicants held before. An applicant that is new or
moves gives an insertion (+1) for its group, and a retraction (-1) for the group that it
leaves. These are folded into a snapshot of the (small) counts table. Both tables keep each
micro-batch in a folder of its own, so one that is run again after a stop adds nothing twice,
and nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from benefitscope.functions import canonical_column, norm, trimmed
from benefitscope.operators.latest import ORDER_COLUMNS, latest_per_key
from benefitscope.streaming.ingest import extract_stream, run_to_end
from benefitscope.streaming.snapshots import add_snapshot, latest_snapshot, snapshots_before

HELD = "beneficiary_id string, extracted_at timestamp, extract_file string, line_no bigint, district string, application_status string"
COUNTS = "district string, application_status string, applicants bigint"


def keyed_lines(stream: DataFrame, lookup: DataFrame) -> DataFrame:
    """Stream lines with the district in dimension spelling and the canonical status."""
    keyed = stream.where(F.col("beneficiary_id").isNotNull()).withColumn("district_key", norm("district"))
    j = keyed.join(lookup.select("district_key", "dim_district"), "district_key", "left")
    return j.select(
        "beneficiary_id",
        *ORDER_COLUMNS,
        F.coalesce(F.col("dim_district"), trimmed("district")).alias("district"),
        canonical_column("application_status").alias("application_status"),
    )


def moves(latest: DataFrame, held: DataFrame) -> DataFrame:
    """(district, application_status, delta): +1 for each applicant's new group, -1 for the one it held.

    `latest` has one line per applicant, `held` any number of earlier ones, of which the last
    counts. An applicant whose earlier line is the later one does not move.
    """
    line = F.struct(*ORDER_COLUMNS, "district", "application_status")
    now, before = latest.select("beneficiary_id", line.alias("now")), held.select("beneficiary_id", line.alias("before"))
    last = now.join(before, "beneficiary_id").groupBy("beneficiary_id").agg(F.max("before").alias("before"))
    moved = now.join(last, "beneficiary_id", "left").where("before IS NULL OR now > before")
    group = lambda c, n: F.when(F.col(c).isNotNull(), F.struct(f"{c}.district", f"{c}.application_status", F.lit(n).alias("delta")))
    return moved.select(F.explode(F.array(group("now", 1), group("before", -1))).alias("move")).where("move IS NOT NULL").select("move.*")


def track_status_counts(
    spark: SparkSession,
    landing: str,
    lookup: DataFrame,
    counts_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Maintain counts per (district, status), each applicant counted once in its latest line."""
    applicants, counts = f"{counts_path}/applicants", f"{counts_path}/counts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        latest = add_snapshot(latest_per_key(batch, ["beneficiary_id"]), applicants, batch_id)
        deltas = moves(latest, snapshots_before(spark, applicants, HELD, batch_id))
        so_far = latest_snapshot(spark, counts, COUNTS, before=batch_id)
        both = so_far.unionByName(deltas.withColumnRenamed("delta", "applicants"))
        per = both.groupBy("district", "application_status").agg(F.sum("applicants").alias("applicants"))
        add_snapshot(per.where("applicants != 0").coalesce(1), counts, batch_id)

    return run_to_end(keyed_lines(extract_stream(spark, landing, max_files_per_trigger), lookup), on_batch, checkpoint)


def current_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The latest snapshot: one row per (district, status) with at least one applicant."""
    return latest_snapshot(spark, f"{counts_path}/counts", COUNTS).where("applicants > 0")
