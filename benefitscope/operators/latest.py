"""Current state of each applicant: its latest extract line.

An applicant (non-NULL beneficiary_id) may arrive on several lines: a batch landed
twice repeats lines exactly, and later batches re-send the applicant with a new state.
The current line is the one with the greatest (extracted_at, extract_file, line_no).

Plan: a partial top-1 per applicant inside each map task, one hash shuffle on
beneficiary_id, a sort inside each partition and a first-row pick. Only the columns the
caller later uses survive column pruning, so the shuffle carries a narrow projection.
An applicant normally has a handful of lines; the map-side top-1 also bounds the case
where one id, or one line landed many times over, holds a large share of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_COLUMNS = ["extracted_at", "extract_file", "line_no"]
LINE_KEYS = ["extract_file", "line_no"]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """The row with the greatest `order` tuple per key; rows with a NULL key are dropped.

    Filtering on row_number() = 1 lets Spark keep only each key's best row inside every
    map task before the shuffle (a partial top-1), then pick the final one after it. A
    key that holds a huge share of the lines -- say one line landed thousands of times --
    therefore ships at most one row per task instead of landing whole in one task.
    """
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (
        df.where(cond)
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def current_applicants(extract: DataFrame) -> DataFrame:
    """One row per non-NULL beneficiary_id: its latest extract line."""
    return latest_per_key(extract, ["beneficiary_id"])


def distinct_lines(extract: DataFrame) -> DataFrame:
    """Each landed line once: copies of a line share (extract_file, line_no)."""
    return extract.dropDuplicates(["extract_file", "line_no"])


def distinct_whole_lines(extract: DataFrame) -> DataFrame:
    """As `distinct_lines`, for callers that need most columns: the lines move and are sorted only once.

    On the way a line's texts are one JSON array, which takes half the room of many columns. Only
    the columns that order lines and the applicant's id stay apart, and can be read without it.
    """
    names = [f.name for f in extract.schema if f.dataType == T.StringType() and f.name not in [*ORDER_COLUMNS, "beneficiary_id"]]
    apart = [c for c in extract.columns if c not in names]
    packed = extract.select(*apart, F.to_json(F.array(*names)).alias("_texts"))
    once = packed.repartition(*LINE_KEYS).dropDuplicates(LINE_KEYS)
    parsed = once.withColumn("_texts", F.from_json("_texts", "array<string>"))
    return parsed.select(*apart, *(F.get("_texts", F.lit(i)).alias(c) for i, c in enumerate(names))).select(*extract.columns)
