"""Streaming results: household spending and the index over a purchase-line stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans.pipeline import PanelRun
from panelkit.sources.workspace import Workspace
from panelkit.streaming.household_index import (
    current_category_expenses,
    current_index,
    start_category_stream,
)


# New purchase files taken per micro-batch, so one trigger never swallows a backlog.
FILES_PER_TRIGGER = 100


def _run_stream(spark: SparkSession, data_dir: str, name: str, run_id: str | None) -> tuple[PanelRun, str]:
    """Run the purchase stream over everything that is new to it; return the output folder.

    Progress and sums are kept under ``run_id``: the same id goes on where the
    last call stopped, no id starts a new stream.
    """
    run = PanelRun(spark, data_dir)
    base = os.path.join(Workspace(spark, run_id=run_id).path, name)
    output_dir = os.path.join(base, "updates")
    query = start_category_stream(
        spark,
        run.panel.path("purchases"),
        run.rated_catalogue,
        run.panel.trips(),
        checkpoint_dir=os.path.join(base, "checkpoint"),
        output_dir=output_dir,
        max_files_per_trigger=FILES_PER_TRIGGER,
    )
    query.awaitTermination()
    return run, output_dir


def purchase_stream_category_expenses(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Household category spend and totals, kept by a streaming job; final table saved."""
    run, output_dir = _run_stream(spark, data_dir, "category_expense_stream", run_id)
    table = current_category_expenses(spark, output_dir)
    return run.workspace.save(table, "stream_household_category_expenses")


def purchase_stream_conspicuous_index(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The household index, kept by a streaming job; final index saved."""
    run, output_dir = _run_stream(spark, data_dir, "index_stream", run_id)
    return run.workspace.save(current_index(spark, output_dir), "stream_conspicuous_index")
