"""The stages on a panel small enough to work out by hand.

All rows are made up for the test.  They hold what makes the order of steps
matter: a product whose first row is unrated, a module and a trip listed twice,
an unknown trip, a missing price, an area whose first Gini is missing, and a
household in a county that no area table lists.
"""

from __future__ import annotations

import datetime
import os
from math import sqrt

import pytest

from panelkit.jobs import areas, catalogue, households, purchases
from panelkit.sources.schemas import PANEL_SCHEMAS

DAY = datetime.date(2011, 3, 1)

ROWS = {
    "products": [
        ("A", 1, "bar", "CANDY", 1, "SNACKS", "FOOD", "b1"),
        ("A", 2, "new bar", "SOAP", 2, "CARE", "HOME", "b9"),
        ("B", 1, "mystery", "UNLISTED", 3, "OTHER", "HOME", "b2"),
        ("B", 2, "known at last", "CANDY", 1, "SNACKS", "FOOD", "b2"),
        ("C", 1, "soap", "SOAP", 2, "CARE", "HOME", "b3"),
    ],
    "product_ratings": [
        ("CANDY", "SWEETS", "FOOD", 3.0, 0.5),
        ("SOAP", "CARE", "HOME", 4.0, 0.8),
        ("SOAP", "CARE", "HOME", 1.0, 0.1),
    ],
    "purchases": [
        (1, "A", 1, 10.0),
        (1, "C", 2, 5.0),
        (2, "A", 1, 4.0),
        (3, "B", 1, 100.0),
        (3, "A", 1, None),
        (9, "A", 1, 7.0),
    ],
    "trips": [(1, 10, DAY, 15.0), (2, 20, DAY, 4.0), (2, 20, DAY, 4.0), (3, 30, DAY, 100.0)],
    "panelists": [
        (10, 10, 2, 1, 4, 6, 3, 5, 1, 9, 1, 1, "00601", 6, 1),
        (20, 27, 1, 2, 0, 5, 2, 3, 9, 9, 2, 2, "00602", 6, 2),
        (30, 26, 1, 3, 8, 0, 4, None, None, 2, 3, 1, "00603", 1, 3),
    ],
    "gini": [
        ("06001", "West", "no value yet", None),
        ("06001", "West", "Alpha", 0.45),
        ("06001", "West", "Alpha again", 0.99),
        ("01003", "East", "Gamma", 0.4),
        ("06001000001", "West", "a part of Alpha", 0.3),
    ],
    "gini_zip": [("ZCTA5 00601", 0.5)],
    "county_income": [(6, 1, "15,000"), (1, 3, "52,762")],
}

CANDY, SOAP = ("CANDY", "SNACKS", "b1"), ("SOAP", "CARE", "b3")
GEOGRAPHY = {
    10: (2.75, "06001", 0.45, "West", "Alpha"),
    20: (3.0, "06002", None, None, None),
    30: (None, "01003", 0.4, "East", "Gamma"),
    None: (3.0, "NANA", None, None, None),
}


@pytest.fixture(scope="module")
def panel_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("worked-panel"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, PANEL_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows_of(df, *columns) -> list[tuple]:
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def by_household(df, *columns) -> dict:
    rows = df.select("household_code", *columns).collect()
    assert len(rows) == 4
    return {r[0]: tuple(r[1:]) for r in rows}


def test_first_row_of_a_product_decides_its_rating(spark, panel_dir):
    assert rows_of(catalogue.rated_catalogue(spark, panel_dir)) == [
        ("A", 1, "bar", "CANDY", "SNACKS", "FOOD", "b1", 3.0, 0.5),
        ("C", 1, "soap", "SOAP", "CARE", "HOME", "b3", 1.0, 0.1),
        ("C", 1, "soap", "SOAP", "CARE", "HOME", "b3", 4.0, 0.8),
    ]
    assert rows_of(catalogue.unrated_products(spark, panel_dir)) == [("B", 1, "mystery", "UNLISTED", "HOME", "b2")]


def test_lines_repeat_with_their_module_and_trip(spark, panel_dir):
    expected = [
        (1, "A", 1, 10.0, *CANDY, 3.0, 0.5, 10, DAY, 15.0),
        (1, "C", 2, 5.0, *SOAP, 4.0, 0.8, 10, DAY, 15.0),
        (1, "C", 2, 5.0, *SOAP, 1.0, 0.1, 10, DAY, 15.0),
        (2, "A", 1, 4.0, *CANDY, 3.0, 0.5, 20, DAY, 4.0),
        (2, "A", 1, 4.0, *CANDY, 3.0, 0.5, 20, DAY, 4.0),
        (3, "A", 1, None, *CANDY, 3.0, 0.5, 30, DAY, 100.0),
        (9, "A", 1, 7.0, *CANDY, 3.0, 0.5, None, None, None),
    ]
    assert rows_of(purchases.rated_purchase_lines(spark, panel_dir)) == sorted(expected, key=repr)


def test_first_valued_gini_of_an_area_counts(spark, panel_dir):
    assert rows_of(areas.clean_gini(spark, panel_dir)) == [
        ("01003", "East", "Gamma", 0.4),
        ("06001", "West", "Alpha", 0.45),
    ]


def test_households_keep_their_index_where_the_county_is_unknown(spark, panel_dir):
    columns = ["conspicuous_consumption", "fips_code", "gini", "state", "area"]
    assert by_household(households.household_geography(spark, panel_dir), *columns) == GEOGRAPHY


def test_income_is_ranked_against_the_county(spark, panel_dir):
    columns = ["county_median_income", "household_income_estimate", "household_income_rank"]
    assert by_household(households.household_income_position(spark, panel_dir), *columns) == {
        10: (15000.0, 14999.0, "Low-Income"),
        20: (None, 100000.0, "High-Income"),
        30: (52762.0, 99999.0, "High-Income"),
        None: (None, None, "High-Income"),
    }


def test_model_table_adds_the_controls(spark, panel_dir):
    table = households.model_table(spark, panel_dir)
    assert by_household(table, "household_age", "household_college", "household_employed") == {
        10: (5.0, 1, 1),
        20: (5.0, 0, 0),
        30: (8.0, 1, 1),
        None: (None, None, None),
    }
    scores = {code: score for code, (score,) in by_household(table, "county_median_income_std").items()}
    assert scores == {10: pytest.approx(-1 / sqrt(2)), 20: None, 30: pytest.approx(1 / sqrt(2)), None: None}
