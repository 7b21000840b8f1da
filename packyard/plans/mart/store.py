"""Mart storage: table locations, primary keys, partition layouts and views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from packyard.operators.shaping import cast_report_types
from packyard.plans.mart import views
from packyard.plans.mart.catalog import publish_to_catalog
from packyard.plans.mart.schemas import MONTH_COLUMNS, ORDER_LINES, PACKS, by_month
from packyard.settings import STOCK_SEARCH_URL
from packyard.sources.layout import Layout
from packyard.sources.tables import StoredTable

KEYS = {ORDER_LINES: ("order_line_id",), PACKS: ("product_id", "actual_length_mm")}

# Users filter on status and dates (partition pruning) and on supplier and line (page skipping).
LAYOUTS = {
    ORDER_LINES: Layout(
        partition_by=("is_overdue",),
        dated_by="order_due_date",
        sort_by=("supplier_id", "purchase_contract_id", "order_line_id"),
    ),
    PACKS: Layout(
        partition_by=("material_status",),
        dated_by="effective_arrival_date",
        sort_by=("supplier_id", "order_line_id", "product_id", "actual_length_mm"),
    ),
}


class Mart:
    """A data mart stored under a target directory, which is created by the first load.

    If `database` is set, its tables and views are also registered persistently in the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        base_url: str = STOCK_SEARCH_URL,
        database: str | None = None,
    ):
        self.spark = spark
        self.target = str(target).rstrip("/")
        self.base_url = base_url
        self.database = database

    def table(self, name: str) -> StoredTable:
        """Return a handle to one of the two mart tables, whether or not it has been loaded."""
        return StoredTable(self.spark, f"{self.target}/{name}", LAYOUTS[name])

    def read_tables(self) -> dict[str, DataFrame]:
        """Read the current contents of each table that has been loaded."""
        tables = {name: self.table(name) for name in KEYS}
        return {name: table.read() for name, table in tables.items() if table.exists()}

    def publish_views(self) -> dict[str, DataFrame]:
        """Register the tables and views as temp views for `spark.sql`, and return them.

        The temp views show the same snapshot until this method is called again. Each table also
        gets a `by_month` view, in which filtering on the month prunes all other partitions.
        """
        stored_tables = {
            name: table for name in KEYS if (table := self.table(name)).exists()
        }
        by_month_dfs = {
            name: table.read_by_month(MONTH_COLUMNS[name])
            for name, table in stored_tables.items()
        }
        tables = {
            name: df.drop(MONTH_COLUMNS[name]) for name, df in by_month_dfs.items()
        }
        published = {**tables, **build_views(tables, self.base_url)}
        for name, df in [
            *published.items(),
            *zip(map(by_month, by_month_dfs), by_month_dfs.values()),
        ]:
            df.createOrReplaceTempView(name)
        if self.database:
            location = f"{self.target}/_catalog"
            publish_to_catalog(
                self.spark, self.database, location, stored_tables, self.base_url
            )
        return published


def build_views(
    tables: Mapping[str, DataFrame], base_url: str = STOCK_SEARCH_URL
) -> dict[str, DataFrame]:
    """Build each view whose source tables are all present in `tables`."""
    lines = tables.get(ORDER_LINES)
    packs = tables.get(PACKS)
    view_dfs = {}
    if lines is not None:
        view_dfs["v_overdue_orders"] = views.overdue_orders(lines)
    if packs is not None:
        view_dfs["v_supplier_delivery_performance"] = (
            views.supplier_delivery_performance(packs)
        )
    if lines is not None and packs is not None:
        view_dfs["v_free_stock_by_article"] = views.free_stock_by_article(packs, lines)
        view_dfs["v_material_journey"] = views.material_journey(packs, lines)
        view_dfs["v_material_availability"] = views.material_availability(
            packs, lines, base_url
        )
    return {name: cast_report_types(df) for name, df in view_dfs.items()}
