"""What a stream keeps between micro-batches, as tables on shared storage.

    <path>/batch_id=<n>/attempt=<id>   what one attempt at a micro-batch wrote

A micro-batch reads only what earlier ones wrote. So one that is run again after a stop writes the
same rows again, into a folder of its own, and nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def add_snapshot(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Writes what a micro-batch keeps, and reads it back."""
    attempt = f"{path}/batch_id={batch_id}/attempt=run-{uuid.uuid4().hex}"
    rows.write.parquet(attempt)
    return rows.sparkSession.read.schema(rows.schema).parquet(attempt)


def snapshots_before(spark: SparkSession, path: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """All rows that micro-batches before `batch_id` have written, with their `batch_id` and `attempt`."""
    try:
        found = spark.read.schema(f"{schema}, batch_id bigint, attempt string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch_id bigint, attempt string")
    return found if batch_id is None else found.where(F.col("batch_id") < batch_id)


def latest_snapshot(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """What the last micro-batch (before the given one) has written, from one of its attempts; no rows if there is none."""
    found = snapshots_before(spark, path, schema, before)
    newest = found.groupBy("batch_id").agg(F.max("attempt").alias("attempt")).orderBy(F.desc("batch_id")).first()
    rows = found.where(F.lit(False)) if newest is None else found.where((F.col("batch_id") == newest["batch_id"]) & (F.col("attempt") == newest["attempt"]))
    return rows.drop("batch_id", "attempt")
