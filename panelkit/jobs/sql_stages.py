"""Reference SQL for the panel stages, used to check the Spark jobs.

Each constant is a chain of common table expressions over the eight input
tables (registered as views under their own names) written in DuckDB's SQL
dialect.  A query's reference SQL is ``WITH <stages> SELECT ...``.  Table
order is the scan order, numbered with ``row_number() OVER ()``.
"""

FIRST_PRODUCTS = """
first_products AS (
  SELECT * EXCLUDE (row_pos, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY upc ORDER BY row_pos) AS rn
    FROM (SELECT *, row_number() OVER () AS row_pos FROM products)
  ) WHERE rn = 1
)"""

PRODUCTS_WITH_RATINGS = FIRST_PRODUCTS + """,
products_with_ratings AS (
  SELECT p.upc, p.upc_ver_uc, p.upc_descr, p.product_module_descr,
         p.product_group_descr AS product_group_descr_x,
         r.product_group_descr AS product_group_descr_y,
         p.department_descr AS department_descr_x,
         r.department_descr AS department_descr_y,
         p.brand_descr, r.rating_avg, r.rating_normalized
  FROM first_products p
  LEFT JOIN product_ratings r ON p.product_module_descr IS NOT DISTINCT FROM r.product_module_descr
)"""

RATED_CATALOGUE = PRODUCTS_WITH_RATINGS + """,
rated_catalogue AS (
  SELECT upc, upc_ver_uc, upc_descr, product_module_descr,
         product_group_descr_x AS product_group_descr, department_descr_x AS department_descr,
         brand_descr, rating_avg, rating_normalized
  FROM products_with_ratings WHERE rating_avg IS NOT NULL
)"""

RATED_LINES = RATED_CATALOGUE + """,
rated_lines AS (
  SELECT pu.trip_code_uc, pu.upc, pu.quantity, pu.total_price_paid,
         c.product_module_descr, c.product_group_descr, c.brand_descr, c.rating_avg, c.rating_normalized,
         t.household_code, t.purchase_date, t.total_spent
  FROM purchases pu
  JOIN rated_catalogue c ON pu.upc IS NOT DISTINCT FROM c.upc
  LEFT JOIN trips t ON pu.trip_code_uc IS NOT DISTINCT FROM t.trip_code_uc
)"""

EXPENSES = RATED_LINES + """,
category AS (
  SELECT household_code, product_group_descr,
         CASE WHEN count(total_price_paid) = count(*) THEN coalesce(sum(total_price_paid), 0) END AS category_spend,
         avg(rating_avg) AS rating_avg,
         count(*) AS n_lines
  FROM rated_lines GROUP BY household_code, product_group_descr
),
expenses AS (
  SELECT household_code, product_group_descr, category_spend, rating_avg,
         CASE WHEN count(category_spend) OVER (PARTITION BY household_code)
                   = count(*) OVER (PARTITION BY household_code)
              THEN sum(category_spend) OVER (PARTITION BY household_code) END AS total_annual_spend
  FROM category
)"""

INDEX = EXPENSES + """,
idx AS (
  SELECT household_code,
         CASE WHEN count(term) = count(*) THEN coalesce(sum(term), 0) END AS conspicuous_consumption
  FROM (SELECT household_code,
               CASE WHEN total_annual_spend <> 0 THEN category_spend / total_annual_spend END * rating_avg AS term
        FROM expenses)
  GROUP BY household_code
)"""

CLEAN_GINI = """
clean_gini AS (
  SELECT fips_code, state, area, y2011 FROM (
    SELECT *, row_number() OVER (PARTITION BY fips_code ORDER BY row_pos) AS rn
    FROM (SELECT *, row_number() OVER () AS row_pos FROM gini)
    WHERE length(fips_code) <= 5 AND y2011 IS NOT NULL
  ) WHERE rn = 1
)"""

# Zero-pad a code without truncating; null gives null.
_PAD2 = "lpad(CAST({c} AS VARCHAR), CAST(greatest(length(CAST({c} AS VARCHAR)), 2) AS INTEGER), '0')"
_PAD3 = "lpad(CAST({c} AS VARCHAR), CAST(greatest(length(CAST({c} AS VARCHAR)), 3) AS INTEGER), '0')"


def fips_code_sql(state: str, county: str) -> str:
    """The five-digit county key as a SQL expression ('NA' for a missing part)."""
    return f"coalesce({_PAD2.format(c=state)}, 'NA') || coalesce({_PAD3.format(c=county)}, 'NA')"


GEOGRAPHY = INDEX + "," + CLEAN_GINI + """,
demographics AS (
  SELECT i.household_code, i.conspicuous_consumption, p.household_income, p.household_size,
         p.household_composition, p.male_head_age, p.female_head_age, p.male_head_education,
         p.female_head_education, p.male_head_employment, p.female_head_employment,
         p.marital_status, p.race, p.panelist_zipcd, p.fips_state_cd, p.fips_county_cd
  FROM idx i LEFT JOIN panelists p ON i.household_code IS NOT DISTINCT FROM p.household_cd
),
geography AS (
  SELECT d.household_code, d.conspicuous_consumption, d.household_income, d.household_size,
         d.household_composition, d.male_head_age, d.female_head_age, d.male_head_education,
         d.female_head_education, d.male_head_employment, d.female_head_employment, d.race,
         d.marital_status, d.fips_state_cd, d.fips_county_cd, d.fips_code, d.panelist_zipcd,
         g.y2011 AS gini, g.state, g.area
  FROM (SELECT *, """ + fips_code_sql("fips_state_cd", "fips_county_cd") + """ AS fips_code FROM demographics) d
  LEFT JOIN clean_gini g ON d.fips_code = g.fips_code
)"""

COUNTY_INCOME_PARSED = """
county_income_parsed AS (
  SELECT state_fips, county_fips,
         CASE WHEN regexp_full_match(replace(median_household_income, ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(replace(median_household_income, ',', '') AS DOUBLE) END AS county_median_income
  FROM county_income
)"""

INCOME_ESTIMATE = """CASE {c}
  WHEN 3 THEN 4999.0 WHEN 4 THEN 7999.0 WHEN 6 THEN 9999.0 WHEN 8 THEN 11999.0
  WHEN 10 THEN 14999.0 WHEN 11 THEN 19999.0 WHEN 13 THEN 24999.0 WHEN 15 THEN 29999.0
  WHEN 16 THEN 34999.0 WHEN 17 THEN 39999.0 WHEN 18 THEN 44999.0 WHEN 19 THEN 49999.0
  WHEN 21 THEN 59999.0 WHEN 23 THEN 69999.0 WHEN 26 THEN 99999.0 WHEN 27 THEN 100000.0 END"""

INCOME_POSITION = GEOGRAPHY + "," + COUNTY_INCOME_PARSED + """,
income_joined AS (
  SELECT g.* EXCLUDE (panelist_zipcd), ci.county_median_income,
         CAST(""" + INCOME_ESTIMATE.format(c="g.household_income") + """ AS DOUBLE) AS household_income_estimate
  FROM geography g
  LEFT JOIN county_income_parsed ci
    ON g.fips_state_cd IS NOT DISTINCT FROM ci.state_fips AND g.fips_county_cd IS NOT DISTINCT FROM ci.county_fips
),
income_position AS (
  SELECT *, CASE WHEN household_income_estimate < county_median_income THEN 'Low-Income' ELSE 'High-Income' END
            AS household_income_rank
  FROM income_joined
)"""

MODEL_TABLE = INCOME_POSITION + """,
model_table AS (
  SELECT *,
         CASE WHEN male_head_age = 0 THEN CAST(female_head_age AS DOUBLE)
              WHEN female_head_age = 0 THEN CAST(male_head_age AS DOUBLE)
              ELSE (male_head_age + female_head_age) / 2.0 END AS household_age,
         CAST((male_head_education >= 4) OR (female_head_education >= 4) AS INTEGER) AS household_college,
         CAST((male_head_employment BETWEEN 1 AND 3) OR (female_head_employment BETWEEN 1 AND 3) AS INTEGER)
           AS household_employed,
         (county_median_income - avg(county_median_income) OVER ())
           / nullif(stddev_samp(county_median_income) OVER (), 0) AS county_median_income_std
  FROM income_position
)"""


def with_stages(stages: str, select: str) -> str:
    """``WITH <stages> <select>``."""
    return "WITH " + stages.strip() + "\n" + select.strip()
