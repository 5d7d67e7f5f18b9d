"""panelkit: household purchase-panel analytics on Apache Spark.

The library loads a product catalogue, purchase lines, shopping trips and
household demographics, scores every household with a spend-weighted
conspicuous-consumption index, enriches the scores with local inequality
(Gini) and county income, and fits linear models with an interaction term.
Every step is a Spark DataFrame transformation; only small sufficient
statistics (regression moments, a handful of quantile candidates) ever reach
the driver.

Layout:

* ``sources``    -- declared schemas, readers for parquet and delimited text,
                    writers, and the run workspace for saved stage tables.
* ``functions``  -- column expressions (strict aggregates, code books, key
                    derivations) and driver-side distribution functions.
* ``operators``  -- generic DataFrame -> DataFrame operators (joins, keep-first
                    deduplication, audits, summaries, spending scores,
                    standardisation, quantiles, regression, densities).
* ``plans``      -- the panel's stages composed from the operators.
* ``jobs``       -- one callable per named result, taking (spark, data_dir).
* ``streaming``  -- the household index kept current over a purchase stream.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
