"""Values carried forward in an order: for each row, what earlier rows of its key held last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], partitions: int | None = None) -> DataFrame:
    """`rows` with `last_<value>`: the last non-NULL value on the key's earlier rows, NULL if none.

    Keys must not be NULL, and `order` must tell a key's rows apart. Rows are sorted by key and
    order across the cluster, so a hot key lies in many partitions. Each partition looks back
    within itself; for what lies before it, it gets one row per key that began earlier, and
    there are fewer such rows than partitions.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The checkpoint fixes which partition holds which rows.
    parts = rows.repartitionByRange(n, *keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    position = F.struct(*order)
    ends = parts.groupBy(*keys, "_part").agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), position)).alias(v) for v in values])
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_part", *[F.last(v, ignorenulls=True).over(before).alias(f"_carried_{v}") for v in values])
    carried = carried.where(" OR ".join(f"_carried_{v} IS NOT NULL" for v in values))

    inside = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    near = parts.select("*", *[F.last(v, ignorenulls=True).over(inside).alias(f"_near_{v}") for v in values])
    found = near.join(F.broadcast(carried), [*keys, "_part"], "left")
    return found.select(*rows.columns, *[F.coalesce(f"_near_{v}", f"_carried_{v}").alias(f"last_{v}") for v in values])
