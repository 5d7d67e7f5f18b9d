"""Stopping, continuing and repeating a panel run."""

from __future__ import annotations

import uuid

from panelkit.plans.pipeline import PanelRun
from panelkit.plans.resumable import STAGES, ResumableRun
from panelkit.sources.workspace import Workspace


def test_a_run_continues_and_remakes_only_what_changed(spark, data_root):
    folder, run_id = str(data_root / "sf0.001"), uuid.uuid4().hex
    made = lambda table: {r.table_name: r.made_in_run for r in table.collect()}
    names = [name for name, *_ in STAGES]
    assert made(ResumableRun(spark, folder, run_id).run(until="conspicuous_index")) == dict.fromkeys(names[:4], 1)
    second = ResumableRun(spark, folder, run_id).run()
    assert made(second) == dict.fromkeys(names[:4], 1) | dict.fromkeys(names[4:], 2)
    counts = {r.table_name: r.row_count for r in second.collect()}
    plain = PanelRun(spark, folder)
    assert counts["model_table"] == plain.model_table.count() and counts["unrated_products"] == plain.unrated_products.count()

    # A copy in another order of files and rows is no change, but a new value in the Gini table is.
    workspace = Workspace(spark)
    workspace.save(spark.read.parquet(f"{folder}/panelists.parquet").repartition(3), "panelists")
    gini = spark.read.parquet(f"{folder}/gini.parquet")
    workspace.save(gini.withColumn("y2011", gini.y2011 + 0.01).coalesce(1), "gini")
    paths = {name: workspace.table_path(name) for name in ("panelists", "gini")}
    assert made(ResumableRun(spark, folder, run_id, paths={"panelists": paths["panelists"]}).run()) == made(second)
    assert made(ResumableRun(spark, folder, run_id, paths=paths).run()) == dict.fromkeys(names[:4], 1) | dict.fromkeys(names[4:], 4)


def test_a_table_without_an_entry_in_the_log_is_made_again(spark, data_root):
    folder, run_id = str(data_root / "sf0.001"), uuid.uuid4().hex
    run = ResumableRun(spark, folder, run_id)
    run._note(1, None, None, None, None, None)  # a run that broke off before its first table was finished
    assert {r.made_in_run for r in run.run(until="unrated_products").collect()} == {2}
