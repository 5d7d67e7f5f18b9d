"""The whole index pipeline from tab- and comma-separated inputs equals the parquet run."""

from __future__ import annotations

import csv
import os

import pyarrow.parquet as pq

from panelkit.plans.pipeline import PanelRun

# Header names as the delimited source files spell them (made up for the test
# in the style of such exports): mixed case, spaces, a year as a name.
RAW_HEADERS = {
    "panelists": {
        "household_cd": "Household_Cd",
        "household_income": "Household_Income",
        "household_size": "Household_Size",
        "panelist_zipcd": "Panelist_ZipCd",
        "fips_state_cd": "Fips_State_Cd",
        "fips_county_cd": "Fips_County_Cd",
    },
    "gini": {"fips_code": "FIPS Code", "state": "State", "area": "Area", "y2011": "2011"},
    "gini_zip": {"area_name": "Area Name", "gini": "Gini"},
    "county_income": {
        "state_fips": "State FIPS",
        "county_fips": "County FIPS",
        "median_household_income": "Median Household Income",
    },
}
FORMATS = {
    "products": "tsv",
    "purchases": "tsv",
    "trips": "tsv",
    "panelists": "tsv",
    "product_ratings": "csv",
    "gini": "csv",
    "gini_zip": "csv",
    "county_income": "csv",
}


def _write_text(src, dst, sep, headers):
    frame = pq.read_table(src).to_pandas()
    frame = frame.rename(columns=headers)
    # Reverse the column order: the reader must bind by name.
    frame = frame[list(frame.columns)[::-1]]
    frame.to_csv(dst, sep=sep, index=False, na_rep="NA", quoting=csv.QUOTE_NONNUMERIC)


def test_index_from_text_equals_parquet(spark, data_root, scratch_dir):
    src = data_root / "sf0.001"
    for name, fmt in FORMATS.items():
        _write_text(src / f"{name}.parquet", os.path.join(scratch_dir, f"{name}.{fmt}"), "\t" if fmt == "tsv" else ",", RAW_HEADERS.get(name, {}))
    from_text = PanelRun(spark, scratch_dir, formats=FORMATS)
    from_parquet = PanelRun(spark, str(src))
    key = lambda r: (r[0] is None, r[0] or 0)
    a = sorted(map(tuple, from_text.model_table.select("household_code", "conspicuous_consumption", "gini", "county_median_income_std").collect()), key=key)
    b = sorted(map(tuple, from_parquet.model_table.select("household_code", "conspicuous_consumption", "gini", "county_median_income_std").collect()), key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[0] == y[0]
        for u, v in zip(x[1:], y[1:]):
            assert (u is None and v is None) or abs(u - v) <= 1e-9 * max(1.0, abs(v)), (x, y)
