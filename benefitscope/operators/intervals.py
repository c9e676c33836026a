"""Joins and counts over periods of time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def points_in_periods(periods: DataFrame, points: DataFrame, start: str, end: str, at: str, bucket_days: int = 91) -> DataFrame:
    """Pairs of a period and a point in time with start <= at < end; a NULL end is no end.

    Both sides are dealt to buckets of time and joined on these, so no pair is made that lies in
    different buckets. A period has one copy for each bucket from its start to its end or to the
    last point. Column names of the two sides must differ.
    """
    bucket = lambda c: F.floor(F.unix_micros(c) / (bucket_days * DAY_MICROS)).cast("int")
    last = points.agg(F.max(at)).first()[0]
    if last is None:
        return periods.join(points, F.lit(False))
    until = F.least(F.coalesce(F.col(end), F.lit(last)), F.lit(last))
    spread = periods.where(F.col(start) <= until).withColumn("_bucket", F.explode(F.sequence(bucket(F.col(start)), bucket(until))))
    dated = points.where(F.col(at).isNotNull()).withColumn("_point_bucket", bucket(F.col(at)))
    inside = (F.col(at) >= F.col(start)) & (F.col(end).isNull() | (F.col(at) < F.col(end)))
    return spread.join(dated, (F.col("_bucket") == F.col("_point_bucket")) & inside).drop("_bucket", "_point_bucket")


def most_at_once(periods: DataFrame, keys: Sequence[str], start: str, end: str, partitions: int | None = None) -> DataFrame:
    """(keys, most, first_at): the greatest number of periods of a key that hold at one instant, and when first.

    Starts count 1 and ends -1, summed per instant. They are sorted by key and time across the
    cluster, so a hot key lies in many partitions. Each partition gives its sum and its greatest
    running sum per key, and these few rows are put together in order.
    """
    n = partitions or int(periods.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lasting = periods.where(F.col(end).isNull() | (F.col(start) < F.col(end)))
    changes = lasting.select(*keys, F.col(start).alias("at"), F.lit(1).alias("change")).unionByName(
        lasting.where(F.col(end).isNotNull()).select(*keys, F.col(end).alias("at"), F.lit(-1).alias("change"))
    )
    events = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    # The checkpoint fixes which partition holds which rows.
    parts = events.repartitionByRange(n, *keys, "at").withColumn("part", F.spark_partition_id()).checkpoint()
    running = F.sum("change").over(Window.partitionBy(*keys, "part").orderBy("at"))
    highest = F.max(F.struct("running", -F.unix_micros("at"), "at")).alias("highest")
    partial = parts.withColumn("running", running).groupBy(*keys, "part").agg(F.sum("change").alias("sum"), highest)
    before = F.coalesce(F.sum("sum").over(Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    peak = F.max(F.struct((F.col("before") + F.col("highest.running")).alias("most"), (-F.col("part")).alias("earlier"), "highest.at")).alias("peak")
    return partial.withColumn("before", before).groupBy(*keys).agg(peak).select(*keys, F.col("peak.most").alias("most"), F.col("peak.at").alias("first_at"))
