"""The size of the batches in which texts reach Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SETTING, _MOST = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let the session send at most 8 MB of rows to Python at a time.

    Spark's own bound is 64 MB.  While a batch is built its buffers double, outside
    the heap and in every task at once, which texts and pages soon reach.  A smaller
    setting is left alone.
    """
    if int(spark.conf.get(_SETTING).rstrip("bB")) > _MOST:
        spark.conf.set(_SETTING, str(_MOST))
