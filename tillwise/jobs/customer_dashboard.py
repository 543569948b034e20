"""Build the customer dashboard's data from purchases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwise.operators import purchases as reports
from tillwise.operators.joins import union_tables
from tillwise.sources.outputs import OutputFolder, OutputVersion

# Maps each panel to the column holding its item labels.
_PANEL_ITEM_COLUMNS = {
    "top_customers": "customer_name",
    "monthly": "month_key",
    "products": "product",
}


def run(
    purchases: DataFrame, output_dir: str, top: int = reports.TOP_CUSTOMERS
) -> OutputVersion:
    """Write the panels ``top_customers``, ``monthly`` and ``products``, plus ``purchase_points``."""
    return OutputFolder(purchases.sparkSession, output_dir).publish(
        {
            "top_customers": reports.top_customers(purchases, top),
            "monthly": reports.monthly_sales(purchases),
            "products": reports.product_shares(purchases),
            "purchase_points": reports.purchase_points(purchases),
        }
    )


def union_panels(version: OutputVersion) -> DataFrame:
    """Union a run's three panels into one DataFrame with ``panel`` and ``item`` columns."""
    panel_dfs = [
        version.read(panel)
        .withColumnRenamed(item_col, "item")
        .select(lit(panel).alias("panel"), "*")
        for panel, item_col in _PANEL_ITEM_COLUMNS.items()
    ]
    return union_tables(panel_dfs)
