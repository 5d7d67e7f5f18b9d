"""One run of the panel analysis: stages computed once, saved, and reused.

``PanelRun`` wires the stages of :mod:`panelkit.plans` together in their
fixed order and saves the tables the analysis keeps (rated catalogue,
household category expenses, the index, the geography, income-position and
model tables) under the run's workspace.  Every later stage reads the saved
copy, which

* cuts the lineage, so losing an executor costs only the current stage, and
* lets several results of one run share the expensive fact-table work.

Stages are built lazily: asking for the model table runs and saves exactly
the stages it depends on, once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators.spending import line_sums
from panelkit.plans import catalogue as cat
from panelkit.plans import geography as geo
from panelkit.plans import households as hh
from panelkit.plans import lines as ln
from panelkit.sources.panel import Panel, load_panel
from panelkit.sources.workspace import Workspace


class PanelRun:
    """Lazily computed, saved stages of one analysis run."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        fmt: str = "parquet",
        formats: dict[str, str] | None = None,
        workspace: Workspace | None = None,
        max_broadcast_bytes: int | None = None,
        paths: dict[str, str] | None = None,
        year: int | None = None,
    ):
        self.spark = spark
        self.panel: Panel = load_panel(spark, data_dir, fmt=fmt, formats=formats, paths=paths, year=year)
        self.workspace = workspace or Workspace(spark)
        self.max_broadcast_bytes = max_broadcast_bytes

    def in_year(self, year: int) -> PanelRun:
        """A run over another year's purchases, trips and Gini, with tables of its own; the catalogue is shared."""
        panel = self.panel
        run = PanelRun(
            self.spark,
            panel.data_dir,
            fmt=panel.fmt,
            formats=panel.formats,
            workspace=Workspace(self.spark, run_id=f"{self.workspace.run_id}-{year}"),
            max_broadcast_bytes=self.max_broadcast_bytes,
            paths=panel.paths,
            year=year,
        )
        run.rated_catalogue = self.rated_catalogue
        run.product_classes = self.product_classes
        return run

    # -- catalogue ---------------------------------------------------------
    @cached_property
    def products_with_ratings(self) -> DataFrame:
        return cat.products_with_ratings(
            self.panel.products(with_order=True), self.panel.product_ratings()
        )

    @cached_property
    def rated_catalogue(self) -> DataFrame:
        return self.workspace.save(cat.rated_catalogue(self.products_with_ratings), "rated_catalogue")

    @cached_property
    def unrated_products(self) -> DataFrame:
        report = cat.unrated_products(self.products_with_ratings)
        return self.workspace.save_delimited(report, "unrated_products")

    @cached_property
    def category_ratings(self) -> DataFrame:
        table = cat.category_ratings(self.panel.product_ratings())
        return self.workspace.save_delimited(table, "category_ratings")

    # -- purchase lines ----------------------------------------------------
    @cached_property
    def rated_lines(self) -> DataFrame:
        return ln.rated_purchase_lines(
            self.panel.purchases(),
            self.rated_catalogue,
            self.panel.trips(),
            max_broadcast_bytes=self.max_broadcast_bytes,
        )

    @cached_property
    def product_classes(self) -> tuple[DataFrame, DataFrame]:
        """The class of each rated UPC, and the group, department and rating of each class."""
        products = self.rated_catalogue.select("upc", *ln.CLASS_COLUMNS)
        return ln.number_values(products, ln.CLASS_COLUMNS, "class_id", self.workspace)

    @cached_property
    def classed_lines(self) -> DataFrame:
        """The rated lines with their household, class and price only, which keeps the joined table small."""
        upcs, _ = self.product_classes
        return ln.classed_lines(self.panel.purchases(), upcs, self.panel.trips(), max_broadcast_bytes=self.max_broadcast_bytes)

    # -- household spending and index --------------------------------------
    @cached_property
    def class_spend(self) -> DataFrame:
        """Sums of the rated lines per household and product class."""
        return line_sums(self.classed_lines, "household_code", "class_id")

    @cached_property
    def category_spend(self) -> DataFrame:
        """The saved spend of each household and product group; :attr:`category_expenses` has whole totals."""
        _, classes = self.product_classes
        spend = hh.category_spend_of_lines(self.classed_lines, classes, self.panel.trips())
        return self.workspace.save(spend, "household_category_expenses")

    @cached_property
    def category_expenses(self) -> DataFrame:
        if "class_spend" not in vars(self):
            return hh.with_whole_totals(self.category_spend)
        _, classes = self.product_classes  # the sums are at hand, so the lines needn't be shuffled again
        return self.workspace.save(hh.category_expenses_of_classes(self.class_spend, classes), "household_category_expenses")

    @cached_property
    def index(self) -> DataFrame:
        return self.workspace.save(hh.household_index(self.category_expenses), "conspicuous_index")

    @cached_property
    def department_index(self) -> DataFrame:
        _, classes = self.product_classes
        return hh.department_index_of_classes(self.class_spend, classes)

    # -- areas -------------------------------------------------------------
    @cached_property
    def clean_gini(self) -> DataFrame:
        return geo.clean_gini(self.panel.gini(with_order=True), self.panel.gini_column)

    @cached_property
    def county_income(self) -> DataFrame:
        return geo.county_income_parsed(self.panel.county_income())

    # -- household enrichment ----------------------------------------------
    @cached_property
    def geography(self) -> DataFrame:
        table = hh.household_geography(self.index, self.panel.panelists(), self.clean_gini, self.panel.gini_column)
        return self.workspace.save(table, "household_geography")

    @cached_property
    def income_position(self) -> DataFrame:
        table = hh.household_income_position(self.geography, self.county_income)
        return self.workspace.save(table, "household_income_position")

    @cached_property
    def model_table(self) -> DataFrame:
        return self.workspace.save(hh.model_table(self.income_position), "model_table")
