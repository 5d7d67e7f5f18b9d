"""Run workspace: where the stages of a run save their tables.

The analysis saves several intermediate tables and continues from the saved
copy.  On a cluster those tables must live in shared storage that survives
the loss of an executor, so the workspace root is the folder the session
names in ``spark.checkpoint.dir``.  Each run gets its own sub-folder, so
concurrent or repeated runs never overwrite each other, and nothing outside
that sub-folder is ever written or removed.

Reading a saved table back cuts the lineage: later stages depend on the
files, not on recomputing the whole plan, and a lost executor only costs the
tasks of the current stage.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.writers import write_delimited

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for saved tables.

    ``spark.checkpoint.dir`` when the session names one, else the checkpoint
    folder set on the Spark context.  Without either, a local session saves
    inside its warehouse directory; on a cluster that directory may belong to
    one machine only, so an explicit setting is required there.
    """
    root = (
        spark.conf.get(CHECKPOINT_CONF, None)
        or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "panelkit-checkpoints")


class Workspace:
    """A run-scoped folder for saved stage tables."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        base = root or checkpoint_root(spark)
        self.run_id = run_id or uuid.uuid4().hex
        self.path = os.path.join(base, "panelkit-runs", self.run_id)
        self._saved: set[str] = set()

    def table_path(self, name: str) -> str:
        return os.path.join(self.path, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as parquet under the run folder and return the saved copy.

        Parquet keeps the exact column types, so the copy reads back with the
        schema it was written with.  That schema is passed to the reader,
        which then skips the footer-reading job of schema inference.
        """
        path = self.table_path(name)
        df.write.mode("overwrite").parquet(path)
        self._saved.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        """Delete a table that this object saved, once nothing reads it any more."""
        self._saved.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.table_path(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def save_delimited(self, df: DataFrame, name: str, *, sep: str = ",") -> DataFrame:
        """Save ``df`` and write it as delimited text with a header beside; return the saved table.

        The text is for people and other tools.  Later steps go on from the
        saved table, which also keeps what text can't tell apart, such as a
        missing value and the letters NA.
        """
        saved = self.save(df, name)
        write_delimited(saved, self.table_path(f"{name}-text"), sep=sep)
        return saved
