"""Typing text fields, and loading text files without shifting rows.  All fields are made up, many spoilt on purpose."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.sources.schemas import PANEL_SCHEMAS
from panelkit.sources.text_fields import COMMA_TABLES, load_text_panel, typed
from panelkit.sources.writers import write_delimited

CASES = [
    (T.IntegerType(), {"007": 7, "+5": 5, " -3\t": -3, "3000000000": None, "1.0": None, "٣": None, "5\n": None, "1e3": None, "NA": None, "": None}),
    (T.LongType(), {"3000000000": 3_000_000_000, "99999999999999999999": None, "12a": None}),
    (T.DoubleType(), {"1.50": 1.5, ".5": 0.5, "5.": 5.0, "(3.5)": None, "$4": None, "1,5": None, "1e3": None, "NaN": None, "Infinity": None, "9" * 400: None}),
    (T.DateType(), {"2011-02-28": datetime.date(2011, 2, 28), "2011-02-30": None, "2/28/2011": None, "2011-2-8": None, "2011": None}),
    (T.StringType(), {" 00601 ": " 00601 ", "NA": None, " NA ": None, "": None, "n/a": "n/a"}),
]


@pytest.mark.parametrize("kind, fields", CASES, ids=lambda x: getattr(x, "typeName", str)() if isinstance(x, T.DataType) else "")
def test_fields_are_typed_or_rejected(spark, kind, fields):
    rows = spark.createDataFrame([(text,) for text in [*fields, None]], "text string")
    found = {r.text: r.value for r in rows.select("text", typed(F.col("text"), kind).alias("value")).collect()}
    assert found == {**fields, None: None}


def test_money_and_scientific_numbers(spark):
    text = F.lit("52,762")
    row = spark.range(1).select(typed(text, T.DoubleType(), money=True), typed(text, T.DoubleType()), typed(F.lit("1.5E7"), T.DoubleType(), scientific=True))
    assert tuple(row.first()) == (52762.0, None, 1.5e7)


def test_loading_keeps_rows_and_rejects(spark, scratch_dir):
    rows = {name: [] for name in PANEL_SCHEMAS}
    rows["products"] = [("001", "1", 'a 12" bar,\nwith a break\tand tab', "M", "x1", "NA", " D ", None), ("002", "2", '"', "M", "7", "G", "D", "b")]
    rows["purchases"] = [("1", "001", "2", "(3.5)"), ("2", "002", "1", "(3.5)"), ("3", "002", "1", " 4.25 "), ("4", "002", " NA", "")]
    rows["county_income"] = [("6", "1", "52,762"), ("6", "2", ".")]
    for name, schema in PANEL_SCHEMAS.items():
        table = spark.createDataFrame(rows[name], T.StructType([T.StructField(c, T.StringType()) for c in schema.names]))
        comma = name in COMMA_TABLES
        write_delimited(table.coalesce(1), f"{scratch_dir}/{name}.{'csv' if comma else 'tsv'}", sep="," if comma else "\t")
    loaded = load_text_panel(spark, scratch_dir)
    assert {tuple(r) for r in loaded.rejects.collect()} == {
        ("products", "product_group_code", "x1", 1),
        ("purchases", "total_price_paid", "(3.5)", 2),
        ("county_income", "median_household_income", ".", 1),
    }
    report = {(r[0], r[1]): tuple(r)[2:] for r in loaded.report.collect()}
    assert report["purchases", "total_price_paid"] == (4, 1, 2) and report["purchases", "quantity"] == (4, 1, 0)
    assert report["products", "product_group_descr"] == (2, 1, 0) and report["products", "upc"] == (2, 0, 0)
    assert len(report) == sum(len(s) for s in PANEL_SCHEMAS.values()) and report["trips", "purchase_date"] == (0, 0, 0)
    products = loaded.tables["products"].orderBy("upc").collect()
    assert (products[0].upc, products[0].upc_descr, products[0].department_descr) == ("001", 'a 12" bar,\nwith a break\tand tab', " D ")
    assert loaded.tables["county_income"].agg(F.sum("median_household_income")).first()[0] == 52762.0
