"""The streaming index equals the batch index after stops, restarts and replays."""

from __future__ import annotations

import glob
import math
import os
import shutil

import pytest

from panelkit.jobs import streams
from panelkit.plans import households as hh
from panelkit.plans import lines as ln
from panelkit.plans.pipeline import PanelRun
from panelkit.sources.workspace import Workspace
from panelkit.streaming.household_index import (
    current_category_expenses,
    current_index,
    latest_snapshot,
    start_category_stream,
    stream_source_path,
)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [("~" if v is None else str(v)) for v in r[:2]])


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert (u is None and v is None) or math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


@pytest.mark.parametrize("order", ["forward", "reverse"])
def test_stream_survives_restart_and_replay(spark, data_root, scratch_dir, order):
    run = PanelRun(spark, str(data_root / "odd"))
    staging = os.path.join(scratch_dir, "staging")
    run.panel.purchases().repartition(4).write.parquet(staging)
    parts = sorted(glob.glob(os.path.join(staging, "*.parquet")))
    if order == "reverse":
        parts = parts[::-1]
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    output = os.path.join(scratch_dir, "output")

    def run_stream():
        query = start_category_stream(
            spark,
            source,
            run.rated_catalogue,
            run.panel.trips(),
            checkpoint_dir=checkpoint,
            output_dir=output,
            max_files_per_trigger=1,
        )
        query.awaitTermination()

    for p in parts[:2]:
        shutil.copy(p, source)
    run_stream()  # first run: two files, then the query stops
    for p in parts[2:]:
        shutil.copy(p, source)
    run_stream()  # restart: only the new files are read
    run_stream()  # replay with nothing new: no change
    assert not os.path.exists(os.path.join(checkpoint, "state"))  # which would grow with the panel

    batch_lines = ln.rated_purchase_lines(spark.read.parquet(staging), run.rated_catalogue, run.panel.trips())
    expected = hh.household_category_expenses(batch_lines)
    _close(_sorted(current_category_expenses(spark, output).collect()), _sorted(expected.collect()))
    _close(_sorted(current_index(spark, output).collect()), _sorted(hh.household_index(expected).collect()))


def test_large_upcs_are_split_and_old_batches_are_not_reopened(spark, data_root, scratch_dir):
    run = PanelRun(spark, str(data_root / "odd"))
    source, output = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "output")
    run.panel.purchases().repartition(5).write.parquet(source)
    start_category_stream(
        spark,
        source,
        run.rated_catalogue,
        run.panel.trips(),
        checkpoint_dir=os.path.join(scratch_dir, "checkpoint"),
        output_dir=output,
        max_files_per_trigger=1,
        max_broadcast_bytes=0,
        part_rows=3,
        snapshot_every=2,
    ).awaitTermination()
    assert latest_snapshot(spark, output) == 3 and latest_snapshot(spark, output, before=3) == 1
    # The damage is made up for the test: reading one of these batches would fail.
    for batch in range(4):
        for path in glob.glob(os.path.join(output, f"batch_id={batch}", "*.parquet")):
            with open(path, "wb"):
                pass
    _close(_sorted(current_category_expenses(spark, output).collect()), _sorted(run.category_expenses.collect()))


def test_single_file_source_path(tmp_path):
    f = tmp_path / "purchases.parquet"
    f.write_bytes(b"")
    assert stream_source_path(str(f)).endswith("{purchases.parquet}")
    assert stream_source_path(str(tmp_path)) == str(tmp_path)


def test_a_named_stream_goes_on_where_it_stopped(spark, data_root, scratch_dir):
    for table in (data_root / "odd").glob("*.parquet"):
        if table.stem != "purchases":
            os.symlink(table, os.path.join(scratch_dir, table.name))
    lines = spark.read.parquet(str(data_root / "odd" / "purchases.parquet")).repartition(4)
    lines.write.parquet(os.path.join(scratch_dir, "all"))
    source = os.path.join(scratch_dir, "purchases.parquet")
    os.makedirs(source)
    parts = sorted(glob.glob(os.path.join(scratch_dir, "all", "*.parquet")))
    name = f"stream-{os.path.basename(scratch_dir)}"
    for part in (parts[:2], parts[2:]):
        for path in part:
            shutil.copy(path, source)
        table = streams.purchase_stream_conspicuous_index(spark, scratch_dir, run_id=name)
    batches = glob.glob(os.path.join(Workspace(spark, run_id=name).path, "index_stream", "updates", "*"))
    assert len([b for b in batches if os.path.isdir(b)]) == 2
    _close(_sorted(table.collect()), _sorted(PanelRun(spark, str(data_root / "odd")).index.collect()))


def test_a_stream_with_running_totals_is_not_continued(spark, data_root, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "state"))
    run = PanelRun(spark, str(data_root / "odd"))
    with pytest.raises(ValueError, match="start anew"):
        start_category_stream(
            spark, scratch_dir, run.rated_catalogue, run.panel.trips(), checkpoint_dir=scratch_dir, output_dir=scratch_dir
        )


def test_the_current_index_needs_one_shuffle(spark, scratch_dir):
    batch = "SELECT 1L household_code, 'A' product_group_descr, 2D spend_sum, 1L spend_known, 1L n_lines, {}D rating_sum"
    for number, rating in enumerate((3, 5)):
        spark.sql(batch.format(rating)).write.parquet(os.path.join(scratch_dir, f"batch_id={number}"))
    index = current_index(spark, scratch_dir)
    assert [tuple(r) for r in index.collect()] == [(1, 4.0)]
    assert index._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    assert index._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange") == 1
