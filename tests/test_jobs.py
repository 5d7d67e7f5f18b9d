"""Jobs against their reference SQL (DuckDB) and against the panel's invariants."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from panelkit.jobs import areas, catalogue, comparisons, coverage, households, panelists, purchases
from panelkit.plans.pipeline import PanelRun

TABLES = "products product_ratings purchases trips panelists gini gini_zip county_income".split()
TABLES += [f"text_{name}" for name in TABLES]

CHECKED = {
    "rating_worklist": (coverage.rating_worklist, coverage.RATING_WORKLIST_SQL),
    "sample_flow_report": (coverage.sample_flow_report, coverage.SAMPLE_FLOW_REPORT_SQL),
    "household_price_premium": (comparisons.household_price_premium, comparisons.HOUSEHOLD_PRICE_PREMIUM_SQL),
    "matched_gini_gap": (comparisons.matched_gini_gap, comparisons.MATCHED_GINI_GAP_SQL),
    "income_rank_levels": (households.income_rank_levels, households.INCOME_RANK_LEVELS_SQL),
    "ingest_rejects": (panelists.ingest_rejects, panelists.INGEST_REJECTS_SQL),
    "rated_catalogue": (catalogue.rated_catalogue, catalogue.RATED_CATALOGUE_SQL),
    "unrated_products": (catalogue.unrated_products, catalogue.UNRATED_PRODUCTS_SQL),
    "department_mismatch_rows": (catalogue.department_mismatch_rows, catalogue.DEPARTMENT_MISMATCH_ROWS_SQL),
    "group_descr_mismatch_count": (catalogue.group_descr_mismatch_count, catalogue.GROUP_DESCR_MISMATCH_COUNT_SQL),
    "top_categories": (catalogue.top_categories, catalogue.TOP_CATEGORIES_SQL),
    "upc_spot_check": (catalogue.upc_spot_check, catalogue.UPC_SPOT_CHECK_SQL),
    "purchase_rating_missing_counts": (purchases.purchase_rating_missing_counts, purchases.PURCHASE_RATING_MISSING_COUNTS_SQL),
    "purchases_with_trips": (purchases.purchases_with_trips, purchases.PURCHASES_WITH_TRIPS_SQL),
    "trip_spend_stats": (purchases.trip_spend_stats, purchases.TRIP_SPEND_STATS_SQL),
    "household_category_spend": (households.household_category_spend, households.HOUSEHOLD_CATEGORY_SPEND_SQL),
    "conspicuous_index": (households.conspicuous_index, households.CONSPICUOUS_INDEX_SQL),
    "index_by_department": (households.index_by_department, households.INDEX_BY_DEPARTMENT_SQL),
    "household_total_check": (households.household_total_check, households.HOUSEHOLD_TOTAL_CHECK_SQL),
    "household_zip_gini": (households.household_zip_gini, households.HOUSEHOLD_ZIP_GINI_SQL),
    "model_table": (households.model_table, households.MODEL_TABLE_SQL),
    "clean_gini": (areas.clean_gini, areas.CLEAN_GINI_SQL),
    "area_code_lookup": (areas.area_code_lookup, areas.AREA_CODE_LOOKUP_SQL),
    "county_income_parsed": (areas.county_income_parsed, areas.COUNTY_INCOME_PARSED_SQL),
    "panelist_income_rank": (panelists.panelist_income_rank, panelists.PANELIST_INCOME_RANK_SQL),
    "panelist_summary": (panelists.panelist_summary, panelists.PANELIST_SUMMARY_SQL),
    "distinct_zip_count": (panelists.distinct_zip_count, panelists.DISTINCT_ZIP_COUNT_SQL),
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return [("~" if v is None else f"{v:.6e}" if isinstance(v, float) else str(v)) for v in row]


def _same(a_rows, b_rows):
    a = sorted([tuple(_norm(v) for v in r) for r in a_rows], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in b_rows], key=_sort_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert (u is None and v is None) or u == pytest.approx(v, rel=1e-9, abs=1e-9), (x, y)
            else:
                assert u == v, (x, y)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    job, sql = CHECKED[name]
    data_dir = data_root / scale
    df = job(spark, str(data_dir))
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir / (t + '.parquet')}')")
    rel = con.sql(sql)
    assert df.columns == rel.columns
    _same(df.collect(), rel.fetchall())


def test_panel_invariants(spark, data_root):
    run = PanelRun(spark, str(data_root / "odd"))
    shares = households.hh.household_category_shares(run.category_expenses)
    sums = (
        shares.where(F.col("total_annual_spend") > 0)
        .groupBy("household_code")
        .agg(F.sum("share").alias("s"), F.count_if(F.col("share").isNull()).alias("nulls"))
        .where(F.col("nulls") == 0)
    )
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    # With non-negative spend the index lies between the household's extreme ratings.
    bounds = run.category_expenses.groupBy("household_code").agg(
        F.min("rating_avg").alias("lo"), F.max("rating_avg").alias("hi"), F.min("category_spend").alias("low_spend")
    )
    joined = run.index.join(bounds, run.index.household_code.eqNullSafe(bounds.household_code))
    outside = joined.where(
        (F.col("low_spend") >= 0)
        & F.col("conspicuous_consumption").isNotNull()
        & ((F.col("conspicuous_consumption") < F.col("lo") - 1e-9) | (F.col("conspicuous_consumption") > F.col("hi") + 1e-9))
    )
    assert outside.count() == 0
    recon = households.household_total_reconciliation(spark, str(data_root / "odd"))
    assert recon.where(~F.col("agrees")).count() == 0


def test_repartitioning_does_not_change_the_index(spark, data_root):
    run = PanelRun(spark, str(data_root / "sf0.001"))
    base = sorted(map(tuple, run.index.collect()), key=str)
    lines = run.rated_lines.repartition(3, "trip_code_uc")
    again = households.hh.household_index(households.hh.household_category_expenses(lines))
    _same(base, again.collect())


def test_department_index_on_hand_made_lines(spark):
    # Odd rows: a null department, a missing price, a zero-spend department
    # and a null household.
    rows = [
        (1, "FOOD", "SNACKS", 10.0, 4.0),
        (1, "FOOD", "SNACKS", 10.0, 2.0),
        (1, "FOOD", "DAIRY", 30.0, 1.0),
        (1, "NON-FOOD", "PAPER", 5.0, 2.5),
        (1, None, "MISC", 7.0, 3.0),
        (2, "FOOD", "DAIRY", None, 1.0),
        (2, "FOOD", "SNACKS", 4.0, 2.0),
        (2, "NON-FOOD", "PAPER", 0.0, 2.0),
        (None, "FOOD", "DAIRY", 2.0, 5.0),
    ]
    lines = spark.createDataFrame(
        rows, "household_code bigint, department_descr string, product_group_descr string, "
        "total_price_paid double, rating_avg double"
    )
    got = {(r[0], r[1]): tuple(r[2:]) for r in households.hh.department_index(lines).collect()}
    # Household 1, FOOD: snacks 20 at mean rating 3, dairy 30 at rating 1.
    assert got[(1, "FOOD")] == (50.0, 2, pytest.approx(20 / 50 * 3 + 30 / 50 * 1))
    assert got[(1, "NON-FOOD")] == (5.0, 1, pytest.approx(2.5))
    assert got[(1, None)] == (7.0, 1, pytest.approx(3.0))
    # A missing price makes the department's spend and index missing.
    assert got[(2, "FOOD")] == (None, 2, None)
    # A zero total gives a missing share, so a missing index.
    assert got[(2, "NON-FOOD")] == (0.0, 1, None)
    assert got[(None, "FOOD")] == (2.0, 1, pytest.approx(5.0))
    assert len(got) == 6
