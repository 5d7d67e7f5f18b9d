"""A panel run that can be stopped and continued, and that remakes only what a changed input touches.

A run id names a folder with a log of finished tables.  Each entry holds the
table's place, its number of rows and a fingerprint of everything it was made
from: the contents of its inputs and the fingerprints of the saved tables before
it.  A later run with the same id keeps a table whose fingerprint is unchanged,
and makes it anew otherwise.  An entry is written after its table, so a table that
was cut off while being written doesn't count; every attempt writes to a folder of
its own, and nothing is overwritten.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.pipeline import PanelRun
from panelkit.sources.panel import Panel
from panelkit.sources.workspace import Workspace

#: The saved tables in order: name, property of the run that makes it, inputs, and saved tables it is made from.
STAGES = (
    ("category_ratings", "category_ratings", ("product_ratings",), ()),
    ("unrated_products", "unrated_products", ("products", "product_ratings"), ()),
    ("household_category_expenses", "category_spend", ("purchases", "products", "product_ratings", "trips"), ()),
    ("conspicuous_index", "index", (), ("household_category_expenses",)),
    ("household_geography", "geography", ("panelists", "gini"), ("conspicuous_index",)),
    ("household_income_position", "income_position", ("county_income",), ("household_geography",)),
    ("model_table", "model_table", (), ("household_income_position",)),
)
#: Inputs of which the first listed row of a key counts, so that their order is part of their content.
ORDERED = ("products", "gini")

_LOG = "run_no int, stage_no int, table_name string, fingerprint string, path string, row_count bigint"


def content_fingerprint(panel: Panel, name: str) -> str:
    """A digest of an input's rows, the same wherever the table lies and however it is split into tasks."""
    table = panel.table(name, with_order=name in ORDERED)
    columns = [F.col("_row_order.row") if c == "_row_order" else F.col(c) for c in table.columns]
    # Sums of the upper half of two hashes, so that repeated rows count and no sum overflows.
    halves = [F.sum(F.shiftright(F.xxhash64(F.lit(seed), *columns), 32)) for seed in (1, 2)]
    return str(tuple(table.agg(F.count("*"), *halves).first()))


class ResumableRun:
    """Runs of the panel analysis that share a run id and so each other's finished tables."""

    def __init__(self, spark: SparkSession, data_dir: str, run_id: str, *, paths: Mapping[str, str] | None = None):
        self.spark, self.data_dir, self.run_id, self.paths = spark, data_dir, run_id, dict(paths or {})
        self._log_path = Workspace(spark, run_id=run_id).table_path("finished-tables")

    def finished(self) -> DataFrame:
        """The log: an entry without a table for each start of a run, and one for each table it finished."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._log_path)
        exists = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)
        return self.spark.read.schema(_LOG).parquet(self._log_path) if exists else self.spark.createDataFrame([], _LOG)

    def _note(self, *entry) -> None:
        self.spark.createDataFrame([entry], _LOG).coalesce(1).write.mode("append").parquet(self._log_path)

    def run(self, *, until: str | None = None) -> DataFrame:
        """Make the tables that are missing or outdated, up to and including ``until``.

        Returns stage_no, table_name, row_count and made_in_run, the number of the
        run that made the table, for all tables finished so far.
        """
        entries = self.finished().collect()  # a few for each run
        run_no = 1 + max((e.run_no for e in entries), default=0)
        self._note(run_no, None, None, None, None, None)
        latest = {e.table_name: e for e in sorted(entries, key=lambda e: e.run_no) if e.table_name}
        attempt = Workspace(self.spark, run_id=f"{self.run_id}/{uuid.uuid4().hex}")
        run = PanelRun(self.spark, self.data_dir, workspace=attempt, paths=self.paths)
        inputs: dict[str, str] = {}
        prints: dict[str, str] = {}
        for stage_no, (name, made_by, tables, earlier) in enumerate(STAGES, 1):
            for table in tables:
                inputs[table] = inputs.get(table) or content_fingerprint(run.panel, table)
            sources = [f"{t}={inputs[t]}" for t in tables] + [prints[t] for t in earlier]
            prints[name] = hashlib.sha256("\n".join([name, made_by, *sources]).encode()).hexdigest()
            done = latest.get(name)
            if done and done.fingerprint == prints[name]:
                setattr(run, made_by, self.spark.read.parquet(done.path))  # later stages go on from the saved copy
            else:
                self._note(run_no, stage_no, name, prints[name], attempt.table_path(name), getattr(run, made_by).count())
            if name == until:
                break
        newest = self.finished().where("table_name IS NOT NULL").groupBy("stage_no", "table_name")
        last = newest.agg(F.max(F.struct("run_no", "row_count")).alias("last"))
        return last.select("stage_no", "table_name", "last.row_count", F.col("last.run_no").alias("made_in_run"))
