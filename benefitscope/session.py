"""Session helpers: the shared work folder and a session for command-line runs."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Rows that a task can sort in memory, even with all columns of an extract line.
ROWS_PER_TASK = 250_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs write their tables, logs and streaming checkpoints below it, so every executor
    sees them and a lost executor loses nothing. A local session without the setting
    gets a fresh folder of its own; a cluster session without it is an error.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="benefitscope-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def bounded_tasks(table: DataFrame) -> Iterator[None]:
    """Within the block, Spark reads and shuffles in enough partitions for a table of this length.

    With a fixed number of partitions, tasks would sort ever more rows as the table grows, and spill
    them. Settings that already give more partitions stay. Only what runs within the block profits:
    a job has to write its table there, not return a lazy one.
    """
    spark = table.sparkSession
    needed = math.ceil(table.count() / ROWS_PER_TASK)
    before = {key: spark.conf.get(key, None) for key in ["spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"]}
    raised = {key: value for key, value in before.items() if needed > int(value or spark.sparkContext.defaultParallelism)}
    try:
        for key in raised:
            spark.conf.set(key, needed)
        yield
    finally:
        for key, value in raised.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def local_session(app: str = "benefitscope", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for command-line runs and tests."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
