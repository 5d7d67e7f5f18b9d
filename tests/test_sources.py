"""Readers bind by name and keep codes as text; saved tables read back with their types."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from panelkit.sources.readers import ORDER_COL, read_delimited_table, read_table, snake_case
from panelkit.sources.schemas import COUNTY_INCOME, GINI
from panelkit.sources.workspace import Workspace


def test_snake_case_names():
    assert snake_case("Household_Cd") == "household_cd"
    assert snake_case("FIPS Code") == "fips_code"
    assert snake_case("2011") == "y2011"
    assert snake_case("Median Household Income") == "median_household_income"


def test_delimited_reader_edge_cases(spark, scratch_dir):
    path = os.path.join(scratch_dir, "gini.csv")
    # Made-up rows: a zero-padded code, NA, an empty field, doubled quotes and a bare inch mark.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('Extra,2011,Area,State,FIPS Code\n')
        fh.write('x,0.41,"a ""b"" c",ST,00601\n')
        fh.write('x,NA,12" PIZZA,ST,36029\n')
        fh.write('x,,  padded  ,ST,1001\n')
        fh.write('x,oops,z,ST,NA\n')
    df = read_delimited_table(spark, path, GINI, sep=",", with_order=True)
    assert df.columns == ["fips_code", "state", "area", "y2011", ORDER_COL]
    rows = [tuple(r)[:4] for r in df.orderBy(ORDER_COL).collect()]
    assert rows == [
        ("00601", "ST", 'a "b" c', 0.41),
        ("36029", "ST", '12" PIZZA', None),
        ("1001", "ST", "padded", None),
        (None, "ST", "z", None),
    ]


def test_tsv_reader_binds_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "county_income.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Median Household Income\tCounty FIPS\tState FIPS\n52,762\t29\t36\n.\t1\t1\n")
    df = read_table(spark, path, COUNTY_INCOME, fmt="tsv")
    assert [tuple(r) for r in df.collect()] == [(36, 29, "52,762"), (1, 1, ".")]


def test_parquet_order_column_follows_file_order(spark, data_root):
    df = read_table(spark, str(data_root / "sf0.001" / "gini.parquet"), GINI, with_order=True)
    rows = [r[ORDER_COL]["row"] for r in df.orderBy(ORDER_COL).collect()]
    assert rows == list(range(len(rows)))


def test_workspace_round_trips_keep_types(spark):
    ws = Workspace(spark)
    schema = T.StructType(
        [
            T.StructField("code", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("x", T.DoubleType()),
            T.StructField("d", T.DateType()),
        ]
    )
    import datetime

    rows = [("00601", 1, 1e7, datetime.date(2011, 1, 2)), (" padded ", None, None, None), ("", 3, -0.5, None)]
    df = spark.createDataFrame(rows, schema)
    parquet_copy = ws.save(df, "round_trip")
    assert parquet_copy.schema == df.schema
    assert sorted(map(tuple, parquet_copy.collect()), key=str) == sorted(rows, key=str)
    text_copy = ws.save_delimited(df, "round_trip_text")
    assert [f.dataType for f in text_copy.schema.fields] == [f.dataType for f in schema.fields]
    assert sorted(map(tuple, text_copy.collect()), key=str) == sorted(rows, key=str)
    assert ws.path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_saved_reports_keep_text_that_looks_missing(spark, scratch_dir):
    rows = [("NA", 1), ("line\nbreak", 2), (None, 3)]
    ws = Workspace(spark, root=scratch_dir)
    saved = ws.save_delimited(spark.createDataFrame(rows, "a string, b int"), "report")
    assert sorted(map(tuple, saved.collect()), key=lambda r: r[1]) == rows
    assert spark.read.text(ws.table_path("report-text")).first()[0] == "a,b"


def test_quoted_line_breaks_stay_in_one_product_row(spark, scratch_dir):
    path = os.path.join(scratch_dir, "products.tsv")
    with open(path, "w") as file:
        file.write('upc\tupc_descr\n1\t"two\nlines"\n2\tone\n')
    found = read_table(spark, path, T.StructType().add("upc", "string").add("upc_descr", "string"), fmt="tsv", multi_line=True)
    assert sorted(map(tuple, found.collect())) == [("1", "two\nlines"), ("2", "one")]
