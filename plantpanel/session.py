"""Session helpers: the shared work folder and lineage cuts.

Iterative steps (singleton pruning, the fixed-effects passes) cut lineage with
reliable checkpoints, and staged jobs write their outputs, under the shared
folder the cluster names in ``spark.checkpoint.dir``.  That setting is read
from the session; only a local session without it gets a fresh private folder.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Rows dealt to one task that groups or sorts them, so that what it holds in memory
# doesn't grow with the table.
DEFAULT_TASK_ROWS = 500_000
TASK_ROWS_CONF = "plantpanel.task.rows"


def _task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_CONF, None) or DEFAULT_TASK_ROWS)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); a
    machine-local folder would be invisible to other executors.  A local
    session without the setting gets a new private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage; "
                "iterative and staged jobs write there"
            )
        configured = tempfile.mkdtemp(prefix="plantpanel-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_folder(spark: SparkSession, name: str) -> str:
    """A folder for the named job under the shared work root."""
    root = work_root(spark).rstrip("/")
    # Checkpoint dirs get a per-application subfolder; keep job outputs beside it.
    return f"{os.path.dirname(root) if _is_app_subfolder(root) else root}/jobs/{name}"


def _is_app_subfolder(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the given path.
    tail = path.rsplit("/", 1)[-1]
    return len(tail) == 36 and tail.count("-") == 4


def tasks_for(df: DataFrame) -> int:
    """Number of partitions to deal the rows of ``df`` to: one per core, and more as the table grows.

    A shuffle without a number is merged into about one partition per core, however
    large those get.  Pass a stored table, whose rows are counted without reading them.
    """
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, math.ceil(df.count() / _task_rows(spark)))


def deal_by_value(df: DataFrame, column: str, rows: Mapping[Any, int]) -> DataFrame:
    """Deal the rows of each value of ``column`` to tasks of their own, and to more of them the more rows it has.

    ``rows`` holds the number of rows of every value.  A table that is then written
    in folders by ``column`` gets one file from each task, which sorts few rows for it.
    """
    # Values taken from the row itself, so a repeated task deals its rows the same way.
    spread, first, ids = F.xxhash64(*df.columns), 0, []
    for value, n in rows.items():
        tasks = math.ceil(n / _task_rows(df.sparkSession))
        ids.append(F.when(F.col(column).eqNullSafe(F.lit(value)), F.lit(first) + F.pmod(spread, F.lit(tasks))))
        first += tasks
    return df.repartitionById(first, F.coalesce(*ids).cast("int"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    Used before a frame is read by several passes, or inside loops, so that a
    lost executor recomputes from the written table rather than the whole
    lineage.  Unlike an RDD checkpoint, the frame is computed once (not once
    for the action and again for the checkpoint write) and re-read as columns.
    The tables are kept under ``<work root>/cuts`` for the life of the job.
    """
    spark = df.sparkSession
    path = f"{work_root(spark).rstrip('/')}/cuts/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
