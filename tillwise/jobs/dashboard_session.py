"""Data layer for the sales dashboard: startup, uploads, filter options and panels."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.functions.columns import require_columns
from tillwise.jobs import order_dataset, sales_dashboard
from tillwise.operators import sales
from tillwise.operators.joins import union_tables
from tillwise.operators.selection import FilterSelection
from tillwise.sources.csv_files import (
    FILE_ORDER,
    ExportValidationResult,
    validate_orders,
)
from tillwise.sources.outputs import OutputFolder, OutputVersion
from tillwise.sources.tables import ORDER_COLUMNS
from tillwise.sources.uploads import (
    STATUS_ACCEPTED,
    parse_order_records,
    validate_uploads,
)

# Maps each filter option table to the string key columns shared by the panels.
_FILTER_OPTION_KEYS = {
    "date_bounds": ("string(first_date) AS key1", "string(last_date) AS key2"),
    "product_options": ("product_id AS key1", "product_name AS key2", "label AS key3"),
    "dimension_values": ("dimension AS key1", "choice AS key2"),
}


@dataclass(frozen=True)
class Dataset:
    """A stored snapshot of the dataset that remains readable while uploads publish new versions."""

    version: OutputVersion

    def origin(self) -> dict:
        """Return the data's ``source`` (file, fallback or upload) and any reason or upload id."""
        return self.version.read_note("origin")

    def lines(self) -> DataFrame:
        """Read the order lines from this version or from the external fallback table."""
        if self.version.has("orders"):
            return self.version.read("orders")
        return sales.with_revenue(
            self.version.spark.read.parquet(self.origin()["location"])
        )

    def choices(self) -> dict[str, DataFrame]:
        """Return the filter option tables by name."""
        return {name: self.version.read(name) for name in _FILTER_OPTION_KEYS}

    def panels(
        self,
        selection: FilterSelection = FilterSelection(),
        top: int = sales.TOP_PRODUCTS,
    ) -> dict[str, DataFrame]:
        """Return the panels by name. Unset date bounds default to the dataset's date range."""
        first_date, last_date = self.version.read("date_bounds").first()
        bounded_selection = replace(
            selection,
            start=selection.start or first_date,
            end=selection.end or last_date,
        )
        return sales_dashboard.panels(self.lines(), bounded_selection, top)

    def screen(self, selection: FilterSelection = FilterSelection()) -> DataFrame:
        """Union all panels and filter options, adding the dataset's ``source`` to each row."""
        option_dfs = [
            df.selectExpr(f"'{name}' AS panel", *_FILTER_OPTION_KEYS[name])
            for name, df in self.choices().items()
        ]
        combined_df = union_tables(
            [sales_dashboard.union_panels(self.panels(selection)), *option_dfs]
        )
        source = lit(self.origin()["source"]).alias("source")
        return combined_df.select(source, "*").fillna("", ["key3"])


@dataclass(frozen=True)
class DashboardSession:
    """A dashboard session with all its state in an output folder, so any process can resume it."""

    spark: SparkSession
    output_dir: str

    def start(
        self, startup_file: str | DataFrame, fallback: str | DataFrame
    ) -> Dataset:
        """Load the dataset from the startup file, using the fallback if it is missing or invalid.

        The file is a CSV path or a DataFrame with at most one upload. A fallback Parquet path is
        read in place and must not be modified; a fallback DataFrame is written to the version.
        """
        is_path = isinstance(startup_file, str)
        validation = (
            validate_orders(self.spark, startup_file)
            if is_path
            else _validate_upload(startup_file)
        )
        origin = {"source": "fallback", "reason": validation.reason}
        with OutputFolder(self.spark, self.output_dir).new_version() as version:
            if validation.status == STATUS_ACCEPTED:
                origin = {"source": "file"}
                version.write("orders", validation.lines.drop(FILE_ORDER))
            elif isinstance(fallback, str):
                require_columns(self.spark.read.parquet(fallback), ORDER_COLUMNS)
                origin["location"] = fallback
            else:
                lines = require_columns(fallback, ORDER_COLUMNS)
                version.write("orders", sales.with_revenue(lines))
            version.write_note("origin", origin)
            order_dataset.write_choices(version, Dataset(version).lines())
        return Dataset(version)

    def replace(self, path: str) -> DataFrame:
        """Replace the dataset with a CSV file or folder if it is valid, and return its status."""
        return order_dataset.replace_from_path(self.spark, path, self.output_dir).read(
            "status"
        )

    def upload(self, uploads: DataFrame) -> DataFrame:
        """Apply uploads in order of arrival and return each one's status."""
        return order_dataset.replace_from_uploads(uploads, self.output_dir).read(
            "status"
        )

    def current(self) -> Dataset:
        """Return the active dataset."""
        version = OutputFolder(self.spark, self.output_dir).latest(having="origin.json")
        if version is None:
            raise FileNotFoundError(
                f"no dashboard has been started in {self.output_dir}"
            )
        return Dataset(version)


def _validate_upload(upload: DataFrame) -> ExportValidationResult:
    results = validate_uploads(upload).take(2)
    if len(results) > 1:
        raise ValueError("there can be only one start-up file")
    if not results:
        return ExportValidationResult("no_file", "there is no start-up file")
    return ExportValidationResult(
        results[0]["status"], results[0]["reason"], parse_order_records(upload)
    )
