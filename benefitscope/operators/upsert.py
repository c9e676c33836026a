"""Idempotent, resumable upsert of extract batches into a warehouse table.

State lives in a folder on shared storage:

    <state>/tables/attempt=<id>   the warehouse table written by one merge attempt (Parquet)
    <state>/lines/attempt=<id>    the keys of the lines that the attempt applied
    <state>/commits/attempt=<id>  the commit of that attempt: its version number and its
                                  folders (one small file)

A run reads the newest commit, applies the lines that no commit has applied, writes the table
of the next version into a folder of its own and only then writes its commit. Lines that land
later in a batch already applied are new lines like others. A run
stopped before its commit leaves the previous version current; the next run writes the
same version again into a new folder, so no batch is lost or applied twice, and nothing
is ever overwritten or deleted. Replaying applied lines is a no-op. One writer at a
time is assumed.

Each merge shuffles the current table plus the new lines on the key; the winner per
key is the line with the greatest ordering tuple.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from benefitscope.operators.latest import latest_per_key


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _commits(spark: SparkSession, state: str) -> DataFrame | None:
    return _read_or_none(spark, f"{state}/commits")


def current_version(spark: SparkSession, state: str) -> int:
    commits = _commits(spark, state)
    if commits is None:
        return 0
    row = commits.agg(F.max("v").alias("v")).collect()[0]
    return int(row["v"] or 0)


def read_version(spark: SparkSession, state: str, version: int) -> DataFrame | None:
    if version == 0:
        return None
    commits = _commits(spark, state)
    # A run stopped after its commit was written may be followed by one of the same version.
    table_dir = commits.where(F.col("v") == version).agg(F.max("table_dir")).collect()[0][0]
    return spark.read.parquet(table_dir)


def unseen_lines(spark: SparkSession, lines: DataFrame, state: str, line_cols: Sequence[str]) -> DataFrame:
    """The distinct lines that no committed attempt has applied."""
    lines = lines.dropDuplicates(list(line_cols))
    commits = _commits(spark, state)
    if commits is None:
        return lines
    applied = [r["lines_dir"] for r in commits.select("lines_dir").distinct().collect()]
    return lines.join(spark.read.parquet(*applied), list(line_cols), "left_anti")


def merge_batches(
    spark: SparkSession,
    lines: DataFrame,
    state: str,
    key: str,
    order: Sequence[str],
    project: Callable[[DataFrame], DataFrame],
    batch_col: str = "extract_file",
    time_col: str = "extracted_at",
    line_cols: Sequence[str] = ("extract_file", "line_no"),
    max_batches: int | None = None,
) -> int:
    """Apply unseen lines, of the `max_batches` oldest batches that have any; returns the version.

    `project` maps landed lines to the warehouse columns (key and order columns kept).
    The table keeps a `versions` column: distinct lines seen per key.
    """
    version = current_version(spark, state)
    fresh = unseen_lines(spark, lines, state, line_cols)
    if max_batches is not None:
        oldest = fresh.groupBy(batch_col).agg(F.min(time_col).alias("_at")).orderBy("_at", batch_col).limit(max_batches)
        fresh = fresh.join(F.broadcast(oldest.select(batch_col)), batch_col, "left_semi")
    attempt = uuid.uuid4().hex
    lines_dir, table_dir = f"{state}/lines/attempt={attempt}", f"{state}/tables/attempt={attempt}"
    fresh.select(*line_cols).write.mode("errorifexists").parquet(lines_dir)
    applied = spark.read.schema(fresh.select(*line_cols).schema).parquet(lines_dir)
    if applied.isEmpty():
        return version
    # The lines as recorded: what lands meanwhile waits for the next run.
    new_lines = lines.dropDuplicates(list(line_cols)).join(applied, list(line_cols), "left_semi").where(F.col(key).isNotNull())
    candidates = project(new_lines).withColumn("versions", F.lit(1).cast("bigint"))
    previous = read_version(spark, state, version)
    if previous is not None:
        candidates = previous.unionByName(candidates)
    # Both halves pre-aggregate per key inside each task before their shuffle (a partial
    # sum and a partial top-1), so a key with a huge share of the lines stays cheap; the
    # join then meets one row per key on each side.
    totals = candidates.groupBy(key).agg(F.sum("versions").alias("_total"))
    winners = latest_per_key(candidates, [key], order)
    merged = winners.join(totals, key).withColumn("versions", F.col("_total")).drop("_total")
    merged.write.mode("errorifexists").parquet(table_dir)
    commit = spark.createDataFrame([(version + 1, table_dir, lines_dir)], "v int, table_dir string, lines_dir string")
    commit.coalesce(1).write.mode("errorifexists").parquet(f"{state}/commits/attempt={attempt}")
    return version + 1


def merge_all(spark: SparkSession, lines: DataFrame, state: str, batches_per_commit: int | None = None, **kw) -> DataFrame:
    """Apply every pending batch, `batches_per_commit` at a time, and return the table."""
    while True:
        before = current_version(spark, state)
        after = merge_batches(spark, lines, state, max_batches=batches_per_commit, **kw)
        if after == before:
            break
    return read_version(spark, state, current_version(spark, state))
