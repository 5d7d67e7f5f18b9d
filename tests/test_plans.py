"""Physical plans of the fact path: JVM-only, partially aggregated, no single-partition steps."""

from __future__ import annotations

import contextlib
import io

import pytest

from panelkit.jobs import coverage, households, models, purchases
from panelkit.plans import households as hh
from panelkit.plans import lines as ln
from panelkit.plans.pipeline import PanelRun
from panelkit.sources.workspace import Workspace

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_index_plan(spark, data_root):
    run = PanelRun(spark, str(data_root / "sf0.001"))
    expenses = hh.household_category_expenses(run.rated_lines)
    plan = _plan(hh.household_index(expenses))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan
    # The small catalogue and trips are broadcast after measuring; the fact table is not shuffled for them.
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 2
    # Spend is aggregated inside each partition before the exchange.
    assert "partial_sum" in plan and "partial_count" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    run = PanelRun(spark, str(data_root / "sf0.001"))
    plan = _plan(run.rated_lines.select("household_code", "total_price_paid"))
    assert "ReadSchema: struct<trip_code_uc:bigint,upc:string,total_price_paid:double>" in plan
    assert "PushedFilters: [IsNotNull(rating_avg)]" in plan


def test_keep_first_limits_before_the_shuffle(spark, data_root):
    run = PanelRun(spark, str(data_root / "sf0.001"))
    plan = _plan(run.products_with_ratings)
    head, _, _ = plan.partition("(1)")
    assert head.count("WindowGroupLimit") == 2


def test_department_index_shuffles_twice(spark):
    lines = spark.createDataFrame(
        [(1, "FOOD", "SNACKS", 2.0, 3.0), (1, "FOOD", "DAIRY", 1.0, 2.0), (2, None, "PAPER", 4.0, 1.0)],
        "household_code bigint, department_descr string, product_group_descr string, "
        "total_price_paid double, rating_avg double",
    )
    plan = _plan(hh.department_index(lines))
    tree = plan.split("\n\n")[0]
    assert not any(node in plan for node in PYTHON_NODES)
    # One partially aggregated exchange on (household, department, group) and
    # one on (household, department) shared by the window and the final grouping.
    assert tree.count("Exchange") == 2
    assert "partial_sum" in plan


def test_results_of_product_classes_equal_those_of_whole_lines(spark, data_root):
    run = PanelRun(spark, str(data_root / "odd"), max_broadcast_bytes=0)
    sums = run.workspace.save(run.class_spend, "sums")
    _, classes = run.product_classes
    lines = ln.rated_purchase_lines(
        run.panel.purchases(), run.rated_catalogue, run.panel.trips(), product_columns=ln.CLASS_COLUMNS
    )
    for got, expected in (
        (hh.category_expenses_of_classes(sums, classes), hh.household_category_expenses(lines)),
        (hh.department_index_of_classes(sums, classes), hh.department_index(lines)),
    ):
        assert got.columns == expected.columns
        keys = [c for c, kind in got.dtypes if kind != "double"]
        found, wanted = (sorted(df.collect(), key=lambda r: str([r[c] for c in keys])) for df in (got, expected))
        assert len(found) == len(wanted)
        for x, y in zip(found, wanted):
            assert all(u == v if u is None or isinstance(u, str) else u == pytest.approx(v) for u, v in zip(x, y)), (x, y)


def test_department_effects_join_the_lines_once(spark, data_root, monkeypatch):
    joined = []
    monkeypatch.setattr(ln, "attach_trips", lambda *a, f=ln.attach_trips, **k: joined.append("whole") or f(*a, **k))
    monkeypatch.setattr(ln, "classed_lines", lambda *a, f=ln.classed_lines, **k: joined.append("classed") or f(*a, **k))
    models.gini_effect_by_department(spark, str(data_root / "sf0.001"))
    assert joined == ["classed"]


def test_shuffled_lines_carry_no_product_texts(spark, data_root):
    lines = PanelRun(spark, str(data_root / "sf0.001")).classed_lines
    assert lines.dtypes == [("household_code", "bigint"), ("class_id", "bigint"), ("total_price_paid", "double")]


def test_sorted_lines_get_their_product_texts_in_place(spark, data_root):
    ordered = _plan(purchases.rated_lines_by_household(spark, str(data_root / "sf0.001")))
    exchange = next(part for part in ordered.split("\n\n") if "rangepartitioning" in part)
    assert "module_id" in exchange and "product_module_descr" not in exchange


@pytest.mark.parametrize("job", [households.household_total_reconciliation, coverage.sample_flow_report])
def test_reports_beside_the_index_do_not_join_the_lines_again(spark, data_root, job):
    assert "purchases.parquet" not in _plan(job(spark, str(data_root / "sf0.001")))


def test_years_share_the_product_classes(spark, data_root):
    run = PanelRun(spark, str(data_root / "sf0.001"))
    assert run.in_year(2011).product_classes is run.product_classes


def test_lines_are_shuffled_once_by_household(spark, data_root, monkeypatch):
    saved = {}
    monkeypatch.setattr(Workspace, "save", lambda w, df, name, f=Workspace.save: saved.update({name: _plan(df)}) or f(w, df, name))
    assert PanelRun(spark, str(data_root / "sf0.001")).category_expenses.count()
    nodes = saved["household_category_expenses"].split("\n\n")
    assert sum("hashpartitioning(household_code" in node and "class_id" in node for node in nodes) == 1


@pytest.mark.parametrize("most_trips", [1, 10_000])
def test_expenses_of_households_in_one_task_or_several(spark, data_root, monkeypatch, most_trips):
    monkeypatch.setattr(hh, "MOST_TRIPS", most_trips)
    run = PanelRun(spark, str(data_root / "odd"), max_broadcast_bytes=0)
    if most_trips == 1:
        assert run.category_spend.where("part IS NOT NULL AND household_code IS NOT NULL").count()
    key = lambda r: (str(r.household_code), str(r.product_group_descr))
    found, wanted = (sorted(df.collect(), key=key) for df in (run.category_expenses, hh.household_category_expenses(run.rated_lines)))
    assert any(r.household_code is None for r in wanted)
    assert [key(r) for r in found] == [key(r) for r in wanted]
    for x, y in zip(found, wanted):
        assert all(u == v if u is None else u == pytest.approx(v) for u, v in zip(x[2:], y[2:])), (x, y)
