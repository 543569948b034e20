"""Incrementally update daily sales from batches of order lines, including late-arriving data.

Each batch atomically publishes its own totals by day and order along with the updated daily table.
Earlier lines are never reprocessed, and an order that spans batches is counted once per day.
To deduplicate orders, a batch reads history only from the month partitions it touches.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, to_date

from tillwise.functions.columns import filter_not_null
from tillwise.functions.dates import month_key
from tillwise.functions.money import from_cents, line_cents
from tillwise.functions.numbers import sum_or_zero
from tillwise.operators.joins import union_tables
from tillwise.sources.outputs import OutputFolder, OutputVersion

BACKFILL_BATCHES = 3
_BEFORE_ALL_LINES = -(2**63)
_DAY_ORDER = ["order_day", "order_id"]


def merge_batch(
    lines: DataFrame, output_dir: str, batch: int, last_line_id: int | None = None
) -> None:
    """Merge a batch into the daily totals. Batch numbers must increase; replays are no-ops.

    ``last_line_id`` is the high-water mark: after this batch, all lines up to that id are merged.
    """
    folder = OutputFolder(lines.sparkSession, output_dir)
    if folder.is_complete(batch):
        return
    previous = folder.latest()
    if previous and batch < previous.number:
        raise ValueError(
            f"batch {batch} comes after batch {previous.number} was merged"
        )

    order_totals_df = (
        filter_not_null(lines, "order_date")
        .groupBy(to_date("order_date").alias("order_day"), "order_id")
        .agg(count("*").alias("line_count"), F.sum(line_cents()).alias("cents"))
    )
    rebalanced_df = order_totals_df.withColumn("month", month_key("order_day")).hint(
        "rebalance", "month"
    )
    paths_by_month = _progress(previous)["months"]
    with folder.new_version(batch) as version:
        orders_df = version.write("orders", rebalanced_df, partition_by="month")
        months = [month for (month,) in orders_df.select("month").distinct().collect()]
        partial_dfs = [
            orders_df.withColumn("orders", isnotnull("order_id").cast("bigint"))
        ]
        if previous:
            partial_dfs.append(previous.read("days"))
        if history_paths := [
            path for month in months for path in paths_by_month.get(month, [])
        ]:
            history_df = lines.sparkSession.read.parquet(
                *(f"{output_dir}/{path}" for path in history_paths)
            )
            # Spark knows the written batch's size, so it can broadcast a small one to avoid a shuffle.
            already_counted_df = history_df.join(orders_df, _DAY_ORDER, "left_semi")
            partial_dfs.append(
                already_counted_df.select(_DAY_ORDER)
                .distinct()
                .withColumn("orders", lit(-1))
            )
        agg_exprs = (
            sum_or_zero(name).alias(name) for name in ("line_count", "orders", "cents")
        )
        version.write(
            "days", union_tables(partial_dfs).groupBy("order_day").agg(*agg_exprs)
        )
        for month in months:
            paths_by_month.setdefault(month, []).append(
                f"{version.name}/orders/month={month}"
            )
        version.write_note(
            "progress", {"months": paths_by_month, "last_line_id": last_line_id}
        )


def backfill(
    lines: DataFrame, output_dir: str, batches: int = BACKFILL_BATCHES
) -> None:
    """Merge the lines above the high-water mark, batched by ``line_id`` range.

    Rerun to resume an interrupted backfill or to pick up new lines with higher ids.
    """
    previous = OutputFolder(lines.sparkSession, output_dir).latest()
    high_water_mark = _progress(previous)["last_line_id"]
    if previous and high_water_mark is None:
        raise ValueError(
            f"batch {previous.number} does not tell up to which line it went"
        )
    pending_df = lines.filter(col("line_id") > high_water_mark) if previous else lines
    min_id, max_id = pending_df.agg(F.min("line_id"), F.max("line_id")).first()
    if min_id is None:
        if not previous:
            merge_batch(lines.limit(0), output_dir, 0, _BEFORE_ALL_LINES)
        return
    bounds = [
        min_id + (max_id + 1 - min_id) * step // batches for step in range(batches + 1)
    ]
    for batch, (start, stop) in enumerate(
        pairwise(bounds), previous.number + 1 if previous else 0
    ):
        batch_df = lines.filter(col("line_id").between(start, stop - 1))
        merge_batch(batch_df, output_dir, batch, stop - 1)


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the line count, distinct order count and revenue per day across all merged batches."""
    daily_df = OutputFolder(spark, output_dir).read("days")
    return daily_df.select(
        "order_day", "line_count", "orders", from_cents("cents").alias("revenue")
    )


def _progress(version: OutputVersion | None) -> dict:
    """Return the order partition paths by month and the ``line_id`` high-water mark, if known."""
    return (
        version.read_note("progress")
        if version
        else {"months": {}, "last_line_id": None}
    )
