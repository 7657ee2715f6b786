"""Limits what a Python worker holds of a table of long texts at a time."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_ROWS = 500


def small_batches(spark: SparkSession) -> None:
    """Hands texts to Python in batches of at most ``BATCH_ROWS`` rows from now on in this session.

    Only memory depends on it, never a result. A smaller limit that the session has stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def give_back_memory() -> None:
    """Returns memory that this Python worker has freed but still holds to the machine.

    Workers live on between stages; without it each keeps as much as its largest batch ever took.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # with the GNU C library only
        trim(0)
