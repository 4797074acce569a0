"""Restartable, append-only stage outputs.

A multi-stage job writes each stage's output to a fresh attempt folder::

    <root>/<stage>/data/run=<run_id>/attempt=<attempt_id>/      the data
    <root>/<stage>/commits/run=<run_id>/attempt=<attempt_id>/   its commit marker

The commit marker is a one-row JSON file written only after the data write
has finished; a stage's output is the newest committed attempt of the run.
So an output is never visible while partial, a retried stage never appends to
an earlier attempt (no doubled rows), and a restarted run skips stages that
already committed and redoes the rest.  Nothing is deleted or renamed:
abandoned attempts stay behind as uncommitted folders.

Markers also carry the row count and audit figures observed while writing.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field
from typing import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("metrics", T.StringType()),
        T.StructField("committed_at", T.StringType()),
    ]
)


def new_id() -> str:
    """A unique id that sorts by creation time (nanoseconds, then a random suffix)."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


@dataclass
class Committed:
    stage: str
    path: str
    format: str
    rows: int
    metrics: dict = field(default_factory=dict)


def _newest(spark: SparkSession, stage: str, folder: str) -> Committed | None:
    """The last commit among the markers in ``folder``; None if there is no such folder."""
    try:
        found = spark.read.schema(MARKER_SCHEMA).json(folder)
        m = found.orderBy(F.col("committed_at").desc()).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if m is None:
        return None
    return Committed(stage, m["path"], m["format"], int(m["rows"]), json.loads(m["metrics"] or "{}"))


class StageStore:
    """Stage outputs of one run under ``root``; pass the same ``run_id`` to resume a run."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_id()
        # Commits made through this store; their markers need not be read back.
        self._known: dict[str, Committed] = {}

    def _data_path(self, stage: str, attempt: str) -> str:
        return f"{self.root}/{stage}/data/run={self.run_id}/attempt={attempt}"

    def _commit_path(self, stage: str) -> str:
        return f"{self.root}/{stage}/commits/run={self.run_id}"

    def committed(self, stage: str) -> Committed | None:
        """The newest committed attempt of ``stage`` in this run, if any."""
        if stage in self._known:
            return self._known[stage]
        return _newest(self.spark, stage, self._commit_path(stage))

    def latest(self, stage: str) -> Committed | None:
        """The newest committed output of ``stage`` over all runs under this root, if any.

        This is where readers find a table that every run replaces.
        """
        return _newest(self.spark, stage, f"{self.root}/{stage}/commits")

    def write(
        self,
        stage: str,
        df: DataFrame,
        *,
        format: str = "parquet",
        options: dict | None = None,
        observations: Sequence[Observation] = (),
        sort_by: Sequence[str] | None = None,
    ) -> Committed:
        """Write ``df`` as a new attempt of ``stage`` and commit it.

        ``observations`` attached to ``df`` are read after the write and stored
        with the commit.  ``sort_by`` writes the output globally ordered.
        """
        attempt = new_id()
        path = self._data_path(stage, attempt)
        counter = Observation(f"{stage}-rows-{attempt}")
        # Counted after the sort: sampling for its ranges reads the rows before it as well.
        out = df.orderBy(*sort_by) if sort_by else df
        out = out.observe(counter, F.count(F.lit(1)).alias("rows"))
        out.write.format(format).options(**(options or {})).mode("errorifexists").save(path)
        metrics: dict = {}
        for obs in observations:
            metrics.update({k: v for k, v in obs.get.items()})
        rows = int(counter.get.get("rows", 0))
        marker = self.spark.createDataFrame(
            [(path, format, rows, json.dumps(metrics, default=str), new_id())], MARKER_SCHEMA
        )
        marker.coalesce(1).write.mode("errorifexists").json(
            f"{self._commit_path(stage)}/attempt={attempt}"
        )
        self._known[stage] = Committed(stage, path, format, rows, metrics)
        return self._known[stage]

    def read(
        self, stage: str, schema: T.StructType | None = None, options: dict | None = None
    ) -> DataFrame:
        """The committed output of ``stage``; fails if the stage has not committed."""
        c = self.committed(stage)
        if c is None:
            raise FileNotFoundError(f"stage '{stage}' of run {self.run_id} has no committed output")
        reader = self.spark.read.format(c.format).options(**(options or {}))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(c.path)


@dataclass
class Stage:
    """One step of a staged job: ``build`` returns (frame, observations) from earlier outputs."""

    name: str
    build: Callable[[StageStore], tuple[DataFrame, Sequence[Observation]]]
    sort_by: Sequence[str] | None = None


def run_stages(store: StageStore, stages: Sequence[Stage]) -> dict[str, Committed]:
    """Run stages in order, skipping those already committed in this run.

    Once a stage has to run, every later stage runs as well, so outputs are
    always built from the current outputs before them.
    """
    results: dict[str, Committed] = {}
    redo = False
    for stage in stages:
        done = None if redo else store.committed(stage.name)
        if done is not None:
            results[stage.name] = done
            continue
        redo = True
        df, observations = stage.build(store)
        results[stage.name] = store.write(
            stage.name, df, observations=observations, sort_by=stage.sort_by
        )
    return results
