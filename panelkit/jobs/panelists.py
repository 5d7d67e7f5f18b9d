"""Panelist results: derived household features, summaries, distributions and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions import codes
from panelkit.jobs.sql_stages import COUNTY_INCOME_PARSED, INCOME_ESTIMATE, fips_code_sql, with_stages
from panelkit.operators import audit
from panelkit.operators.density import histogram, kernel_density
from panelkit.operators.joins import lookup_join
from panelkit.operators.summaries import strict_column_summary
from panelkit.plans import geography as geo
from panelkit.sources.panel import load_panel
from panelkit.sources.readers import read_table
from panelkit.sources.schemas import PANEL_SCHEMAS, PANEL_TABLES
from panelkit.sources.text_fields import MONEY_COLUMNS, count_rejects, loaded_type, with_rejects

HISTOGRAM_BINS = 30
DENSITY_POINTS = 512


def panelist_fips_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panelist's five-digit county code from the state and county codes."""
    p = load_panel(spark, data_dir).panelists()
    return p.select("household_cd", codes.fips_code("fips_state_cd", "fips_county_cd").alias("fips_code"))


PANELIST_FIPS_CODES_SQL = (
    f"SELECT household_cd, {fips_code_sql('fips_state_cd', 'fips_county_cd')} AS fips_code FROM panelists"
)


def panelist_income_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panelist's income bracket code recoded to a dollar estimate."""
    p = load_panel(spark, data_dir).panelists()
    return p.select(
        "household_cd", "household_income", codes.income_estimate("household_income").alias("household_income_estimate")
    )


PANELIST_INCOME_ESTIMATE_SQL = (
    "SELECT household_cd, household_income, CAST("
    + INCOME_ESTIMATE.format(c="household_income")
    + " AS DOUBLE) AS household_income_estimate FROM panelists"
)


def panelist_income_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low/High income rank of each panelist against the county median income."""
    panel = load_panel(spark, data_dir)
    county = geo.county_income_parsed(panel.county_income())
    joined = lookup_join(
        panel.panelists(), county, [("fips_state_cd", "state_fips"), ("fips_county_cd", "county_fips")]
    )
    est = codes.income_estimate("household_income")
    return joined.select(
        "household_cd",
        est.alias("household_income_estimate"),
        "county_median_income",
        codes.income_rank(est, "county_median_income").alias("household_income_rank"),
    )


PANELIST_INCOME_RANK_SQL = with_stages(
    COUNTY_INCOME_PARSED,
    """SELECT household_cd, household_income_estimate, county_median_income,
              CASE WHEN household_income_estimate < county_median_income THEN 'Low-Income' ELSE 'High-Income' END
                AS household_income_rank
       FROM (SELECT p.household_cd, CAST("""
    + INCOME_ESTIMATE.format(c="p.household_income")
    + """ AS DOUBLE) AS household_income_estimate, c.county_median_income
             FROM panelists p LEFT JOIN county_income_parsed c
               ON p.fips_state_cd IS NOT DISTINCT FROM c.state_fips
              AND p.fips_county_cd IS NOT DISTINCT FROM c.county_fips)""",
)


def panelist_household_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household age from the two heads' age codes (0 marks an absent head)."""
    p = load_panel(spark, data_dir).panelists()
    return p.select("household_cd", codes.household_age("male_head_age", "female_head_age").alias("household_age"))


PANELIST_HOUSEHOLD_AGE_SQL = """
SELECT household_cd,
       CASE WHEN male_head_age = 0 THEN CAST(female_head_age AS DOUBLE)
            WHEN female_head_age = 0 THEN CAST(male_head_age AS DOUBLE)
            ELSE (male_head_age + female_head_age) / 2.0 END AS household_age
FROM panelists"""


def panelist_household_college(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 where either head has an education code of at least 4."""
    p = load_panel(spark, data_dir).panelists()
    flag = codes.household_college("male_head_education", "female_head_education")
    return p.select("household_cd", flag.alias("household_college"))


PANELIST_HOUSEHOLD_COLLEGE_SQL = """
SELECT household_cd, CAST((male_head_education >= 4) OR (female_head_education >= 4) AS INTEGER) AS household_college
FROM panelists"""


def panelist_household_employed(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 where either head has an employment code from 1 to 3."""
    p = load_panel(spark, data_dir).panelists()
    flag = codes.household_employed("male_head_employment", "female_head_employment")
    return p.select("household_cd", flag.alias("household_employed"))


PANELIST_HOUSEHOLD_EMPLOYED_SQL = """
SELECT household_cd,
       CAST((male_head_employment BETWEEN 1 AND 3) OR (female_head_employment BETWEEN 1 AND 3) AS INTEGER)
         AS household_employed
FROM panelists"""


def panelist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict min, max and mean of the income code and household size, as rows."""
    p = load_panel(spark, data_dir).panelists()
    return strict_column_summary(p, {"income": "household_income", "size": "household_size"})


def _strict(agg: str, c: str) -> str:
    return f"CASE WHEN count({c}) = count(*) THEN CAST({agg}({c}) AS DOUBLE) END"


PANELIST_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{stat}_{label}' AS statistic, {_strict(agg, c)} AS value FROM panelists"
    for label, c in (("income", "household_income"), ("size", "household_size"))
    for stat, agg in (("min", "min"), ("max", "max"), ("mean", "avg"))
)


def distinct_zip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct panelist ZIP codes, a missing ZIP counting as one value."""
    return audit.distinct_count(load_panel(spark, data_dir).panelists(), "panelist_zipcd", name="n_unique_zipcd")


DISTINCT_ZIP_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_unique_zipcd FROM (SELECT DISTINCT panelist_zipcd FROM panelists)"""


def income_histogram(spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of the income code in equal-width bins, empty bins kept."""
    return histogram(load_panel(spark, data_dir).panelists(), "household_income", bins=bins)


def income_density(spark: SparkSession, data_dir: str, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of the income code over its range."""
    return kernel_density(load_panel(spark, data_dir).panelists(), "household_income", points=points)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, position, row count and null count of every column of every input."""
    panel = load_panel(spark, data_dir)
    return audit.table_profile({name: panel.table(name) for name in PANEL_TABLES})


def panel_ingest(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the eight inputs with their declared schemas and report what was read.

    Every column is bound by name and cast, so a missing column fails here and
    not deep inside a later job.  Returns one row per table: its columns, rows,
    values and the values that did not parse as the declared type.
    """
    panel, parts = load_panel(spark, data_dir, fmt=fmt), None
    for name, schema in PANEL_SCHEMAS.items():
        as_text = T.StructType([T.StructField(field.name, T.StringType()) for field in schema])
        given = read_table(spark, panel.path(name), as_text, fmt=fmt, multi_line=name == "products")
        for table, is_parsed in ((given, False), (panel.table(name), True)):
            values = sum((F.count(F.col(f"`{c}`")) for c in table.columns), F.lit(0).cast("bigint"))
            counts = table.agg(F.count("*").alias("n"), values.alias("v")).select(
                F.lit(name).alias("table_name"), F.lit(len(schema)).alias("column_count"), "n", "v", F.lit(is_parsed).alias("parsed")
            )
            parts = counts if parts is None else parts.unionByName(counts)
    parsed = F.sum(F.when(F.col("parsed"), F.col("v")).otherwise(0))
    return parts.groupBy("table_name", "column_count").agg(
        F.max("n").alias("row_count"), parsed.alias("value_count"), (F.sum("v") - 2 * parsed).alias("unparsed_count")
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw values that don't parse, by input and column, with how often each occurs.

    Reads the inputs as untyped text, from ``text_{name}`` tables whose columns
    hold each field as delivered.
    """
    parts = None
    for name, schema in PANEL_SCHEMAS.items():
        fields = spark.read.parquet(f"{data_dir}/text_{name}.parquet")
        found = count_rejects(with_rejects(fields, schema), name)
        parts = found if parts is None else parts.unionByName(found)
    return parts


def _ingest_rejects_sql() -> str:
    parts = []
    for name, schema in PANEL_SCHEMAS.items():
        for field in schema:
            kind = loaded_type(field).simpleString()
            if kind == "string":
                continue
            bare = f"trim({field.name}, ' \t')"
            number = f"replace({bare}, ',', '')" if field.name in MONEY_COLUMNS else bare
            pattern, cast = {
                "date": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", f"TRY_CAST({number} AS DATE) IS NOT NULL"),
                "double": ("[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", f"isfinite(TRY_CAST({number} AS DOUBLE))"),
            }.get(kind, ("[+-]?[0-9]+", f"TRY_CAST(ltrim({number}, '+') AS {kind}) IS NOT NULL"))
            parts.append(
                f"SELECT '{name}' AS table_name, '{field.name}' AS column_name, {field.name} AS raw_value, count(*) AS n FROM text_{name} "
                f"WHERE {bare} NOT IN ('', 'NA') AND NOT coalesce(regexp_full_match({number}, '{pattern}') AND {cast}, false) GROUP BY ALL"
            )
    return "\nUNION ALL\n".join(parts)


INGEST_REJECTS_SQL = _ingest_rejects_sql()
