"""Column expressions for the panel's codes, keys and derived household features.

All of these are native Spark expressions (no Python UDF), so they run inside
whole-stage codegen next to the scans and joins that use them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Income bracket code -> dollar estimate.  Brackets map to their upper limit,
# except the open top bracket (27), which maps to its lower limit.  Any other
# code, including the unmapped 28-30, has no estimate.
INCOME_CODE_BOOK: dict[int, float] = {
    3: 4999.0,
    4: 7999.0,
    6: 9999.0,
    8: 11999.0,
    10: 14999.0,
    11: 19999.0,
    13: 24999.0,
    15: 29999.0,
    16: 34999.0,
    17: 39999.0,
    18: 44999.0,
    19: 49999.0,
    21: 59999.0,
    23: 69999.0,
    26: 99999.0,
    27: 100000.0,
}

LOW_INCOME = "Low-Income"
HIGH_INCOME = "High-Income"

# A plain decimal number: optional sign, digits, optional decimal point.
_PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def zero_pad(x: Column | str, width: int) -> Column:
    """Left-pad a code with zeros to ``width`` characters, never truncating.

    Integral numbers are formatted as whole numbers first (6 -> '06', not
    '6.'), and a value already longer than ``width`` is kept whole
    (1234 at width 3 stays '1234').  Null stays null.
    """
    x = _c(x)
    text = x.cast("string")
    return F.when(
        text.isNotNull(), F.lpad(text, F.greatest(F.length(text), F.lit(width)), F.lit("0"))
    )


def fips_code(state: Column | str, county: Column | str) -> Column:
    """Five-digit county key: state padded to 2, county padded to 3.

    A missing part is written as the two letters ``NA``, as a text paste
    would, so (null, null) gives ``'NANA'``; such keys never match a real
    county.
    """
    return F.concat(
        F.coalesce(zero_pad(state, 2), F.lit("NA")),
        F.coalesce(zero_pad(county, 3), F.lit("NA")),
    )


def zip_from_area(area_name: Column | str) -> Column:
    """ZIP from a ZIP-area name: the text from the 7th character on.

    'ZCTA5 00601' -> '00601'.  Shorter names give the empty string and null
    stays null.  Characters, not bytes, are counted.
    """
    return _c(area_name).substr(F.lit(7), F.lit(2_147_483_647))


def parse_money(x: Column | str) -> Column:
    """Parse a money amount written with thousands commas ('52,762' -> 52762.0).

    After removing commas the text must be a plain decimal number; anything
    else ('.', '', '12f', 'n/a') is null rather than an error.
    """
    cleaned = F.regexp_replace(_c(x), ",", "")
    return F.when(cleaned.rlike(_PLAIN_NUMBER), cleaned.try_cast("double"))


def code_lookup(x: Column | str, book: Mapping[int, float]) -> Column:
    """Look a code up in ``book``; codes not in the book (and null) give null."""
    pairs: list[Column] = []
    for key, value in book.items():
        pairs += [F.lit(key), F.lit(float(value))]
    return F.when(_c(x).isNotNull(), F.try_element_at(F.create_map(*pairs), _c(x)))


def income_estimate(code: Column | str, book: Mapping[int, float] = INCOME_CODE_BOOK) -> Column:
    """Dollar estimate of a household income bracket code."""
    return code_lookup(code, book)


def income_rank(
    estimate: Column | str,
    median: Column | str,
    *,
    low: str = LOW_INCOME,
    high: str = HIGH_INCOME,
    missing_is_high: bool = True,
) -> Column:
    """'Low-Income' when the estimate is below the county median, else 'High-Income'.

    Ties are high.  By default a missing estimate or median is also high; with
    ``missing_is_high=False`` it gives null instead.
    """
    est, med = _c(estimate), _c(median)
    if missing_is_high:
        return F.when(est < med, F.lit(low)).otherwise(F.lit(high))
    return F.when(est < med, F.lit(low)).when(est >= med, F.lit(high))


def relabel_levels(x: Column | str, levels: Sequence[object], labels: Sequence[str]) -> Column:
    """Map each listed level (compared as text) to its label; other values give null."""
    if len(levels) != len(labels):
        raise ValueError("levels and labels differ in length")
    pairs: list[Column] = []
    for level, label in zip(levels, labels):
        pairs += [F.lit(str(level)), F.lit(label)]
    text = _c(x).cast("string")
    return F.when(text.isNotNull(), F.try_element_at(F.create_map(*pairs), text))


def household_age(male: Column | str, female: Column | str) -> Column:
    """Mean of the two heads' age codes; 0 marks an absent head.

    (0, f) -> f, (m, 0) -> m, else (m + f) / 2.  A null in a compared code
    gives null.
    """
    m, f = _c(male), _c(female)
    return (
        F.when(m == 0, f.cast("double"))
        .when(f == 0, m.cast("double"))
        .otherwise((m + f) / F.lit(2.0))
    )


def household_college(male_education: Column | str, female_education: Column | str) -> Column:
    """1 if either head's education code is at least 4, 0 if both are below, else null."""
    flag = (_c(male_education) >= 4) | (_c(female_education) >= 4)
    return flag.cast("int")


def household_employed(
    male_employment: Column | str, female_employment: Column | str
) -> Column:
    """1 if either head's employment code is 1 to 3, 0 if both are known and outside, else null."""
    m, f = _c(male_employment), _c(female_employment)
    flag = ((m >= 1) & (m <= 3)) | ((f >= 1) & (f <= 3))
    return flag.cast("int")
