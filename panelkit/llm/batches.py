"""How many texts Spark hands to a Python task at a time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Whole texts in a batch.  Spark's 10,000 rows are tens of megabytes, which the executor and its worker both hold.
TEXTS_IN_BATCH = 1_000

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside send at most TEXTS_IN_BATCH rows at a time; afterwards the session's own bound holds again."""
    before = spark.conf.get(_ROWS)
    if not 0 < int(before) <= TEXTS_IN_BATCH:  # 0 or less means no bound
        spark.conf.set(_ROWS, TEXTS_IN_BATCH)
    try:
        yield
    finally:
        spark.conf.set(_ROWS, before)
