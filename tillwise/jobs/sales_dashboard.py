"""Recompute every sales dashboard panel for a given filter selection."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from tillwise.functions.columns import require_columns
from tillwise.jobs.order_dataset import write_choices
from tillwise.operators import sales
from tillwise.operators.customers import rfm_with_segment
from tillwise.operators.joins import union_tables
from tillwise.operators.selection import FilterSelection
from tillwise.session import apply_concurrently
from tillwise.sources.csv_files import load_or_fallback
from tillwise.sources.outputs import OutputFolder, OutputVersion
from tillwise.sources.scratch import checkpoint
from tillwise.sources.tables import ORDER_COLUMNS

NO_DATA = "No data"

# Maps each panel's columns to the common schema: (keys, revenue, count, additional measure).
_PANEL_LAYOUT = {
    "trend": (["order_date"], "revenue", "orders", "ma7"),
    "totals": ([], "revenue", "orders", "avg_order_value"),
    "top_products": (sales.PRODUCT_KEYS, "revenue", "quantity", "NULL"),
    "segments": (sales.HIERARCHY, "revenue", "unique_customers", "NULL"),
    "rfm": (["customer_id"], "monetary", "frequency", "recency"),
}
PANELS = tuple(_PANEL_LAYOUT)


def run(
    lines: DataFrame,
    output_dir: str,
    selection: FilterSelection = FilterSelection(),
    top: int = sales.TOP_PRODUCTS,
) -> OutputVersion:
    """Write the five panels, ``panel_status`` and the filter options for the full dataset.

    The ``hierarchy`` table contains the segment chart's rows with subtotals. The lines are scanned
    twice: once for the filtered rows shared by all panels, and once for the filter options.
    """
    with OutputFolder(lines.sparkSession, output_dir).new_version() as version:
        _write_dashboard(version, lines, selection, top)
    return version


def run_from_path(
    spark: SparkSession,
    path: str,
    output_dir: str,
    fallback: DataFrame,
    selection: FilterSelection = FilterSelection(),
    top: int = sales.TOP_PRODUCTS,
) -> OutputVersion:
    """Write the dashboard from a CSV file or folder, or the fallback if it is missing or invalid.

    The ``origin`` metadata records the ``source`` (file or fallback) and the fallback ``reason``.
    """
    load_result = load_or_fallback(spark, path, fallback)
    with OutputFolder(spark, output_dir).new_version() as version:
        _write_dashboard(version, load_result.lines, selection, top)
        version.write_note(
            "origin", {"source": load_result.source, "reason": load_result.reason}
        )
    return version


def panels(
    lines: DataFrame,
    selection: FilterSelection = FilterSelection(),
    top: int = sales.TOP_PRODUCTS,
) -> dict[str, DataFrame]:
    """Return the panels and ``hierarchy`` by name, scanning the order lines once."""
    report_specs = _build_report_specs(lines, selection, top)
    return dict(zip(report_specs, apply_concurrently(list(report_specs.values()))))


def _build_report_specs(
    lines: DataFrame, selection: FilterSelection, top: int
) -> dict[str, tuple[Callable[[DataFrame], DataFrame], DataFrame]]:
    """Map each output table to its report function and its input, filtered from one checkpoint.

    The top products and RFM panels ignore the product filter, and the segment chart ignores the
    segment filter, because each compares across the values that filter would exclude.
    """
    any_product = replace(selection, products=None)
    any_segment = replace(selection, segment=None)
    combined_filter = any_product.condition() | any_segment.condition()
    base_df = checkpoint(
        require_columns(lines, ORDER_COLUMNS)
        .filter(combined_filter)
        .select(*ORDER_COLUMNS)
    )
    return {
        "trend": (sales.trend, selection.apply(base_df)),
        "totals": (sales.kpis, selection.apply(base_df)),
        "top_products": (
            partial(sales.top_products, n=top),
            any_product.apply(base_df),
        ),
        "segments": (sales.segment_breakdown, any_segment.apply(base_df)),
        "hierarchy": (sales.segment_rollup, any_segment.apply(base_df)),
        "rfm": (rfm_with_segment, any_product.apply(base_df)),
    }


def _write_dashboard(
    version: OutputVersion, lines: DataFrame, selection: FilterSelection, top: int
) -> None:
    def write_panel(name: str, report_fn: Callable, filtered_df: DataFrame) -> None:
        version.write(name, report_fn(filtered_df))

    def write_panels(lines: DataFrame) -> None:
        report_specs = _build_report_specs(lines, selection, top).items()
        tasks = [
            (partial(write_panel, name, report_fn), df)
            for name, (report_fn, df) in report_specs
        ]
        apply_concurrently(tasks)
        version.write(
            "panel_status", panel_status({name: version.read(name) for name in PANELS})
        )

    require_columns(lines, ORDER_COLUMNS)
    apply_concurrently(
        [(write_panels, lines), (partial(write_choices, version), lines)]
    )


def union_panels(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the panels into one schema: up to three string keys, ``revenue``, ``n``, ``measure``."""
    panel_dfs = []
    for panel, (keys, revenue, count, measure) in _PANEL_LAYOUT.items():
        key_exprs = [f"string({key})" for key in keys] + ["''"] * (3 - len(keys))
        panel_dfs.append(
            tables[panel].selectExpr(
                f"'{panel}' AS panel",
                *(
                    f"{expr} AS key{index}"
                    for index, expr in enumerate(key_exprs, start=1)
                ),
                f"{revenue} AS revenue",
                f"{count} AS n",
                f"double({measure}) AS measure",
            )
        )
    return union_tables(panel_dfs)


def panel_status(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each chart's row count, with a placeholder message for empty charts."""
    message = when(F.count("*") == 0, NO_DATA).alias("message")
    return union_tables(
        df.agg(lit(panel).alias("panel"), F.count("*").alias("row_count"), message)
        for panel, df in tables.items()
        if panel != "totals"
    )
