"""Data drift metrics that compare scoring data with a model's training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from tillwise.functions.columns import as_column
from tillwise.functions.numbers import nan_to_null, sum_or_zero
from tillwise.operators.ordering import assign_range_slices, with_running_totals
from tillwise.operators.profiling import categorical_columns, numeric_columns
from tillwise.session import create_small_dataframe
from tillwise.sources.scratch import checkpoint

_SIDES = ("train", "intake")


def input_drift(train_df: DataFrame, intake_df: DataFrame) -> DataFrame:
    """Return one row of drift metrics per numeric or categorical training ``attribute``.

    Each row has both datasets' missing value rates, ``unseen_rows`` (intake rows outside the
    training categories or range) and a ``distance`` from 0 to 1: Kolmogorov-Smirnov for numeric
    columns, total variation for categorical ones. The last two are exact, and null unless both
    datasets have values. Each input is scanned once and aggregated to counts per distinct value.
    """
    kinds = dict.fromkeys(numeric_columns(train_df), "numeric")
    kinds |= dict.fromkeys(categorical_columns(train_df), "categorical")
    values = _unpivot_attributes(train_df, kinds, "train").union(
        _unpivot_attributes(intake_df, kinds, "intake")
    )
    side_counts = (count_if(col("side") == side).alias(side) for side in _SIDES)
    counts = checkpoint(
        values.groupBy("attribute", "number", "category").agg(*side_counts)
    )

    is_missing = isnull("number") & isnull("category")
    totals = counts.groupBy("attribute").agg(
        *(
            sum_or_zero(when(is_missing, col(side))).alias(f"{side}_gaps")
            for side in _SIDES
        ),
        *(
            sum_or_zero(when(~is_missing, col(side))).alias(f"total_{side}")
            for side in _SIDES
        ),
    )
    # The totals are safe to broadcast: they have only one row per input column.
    category_counts = counts.filter("category IS NOT NULL").join(
        broadcast(totals), "attribute"
    )
    numeric_counts = counts.filter("number IS NOT NULL")
    distances = _numeric_drift(numeric_counts).union(
        _categorical_drift(category_counts)
    )

    spark = train_df.sparkSession
    attributes = create_small_dataframe(
        spark, list(kinds.items()), "attribute string, kind string"
    )
    has_distance = isnotnull("distance")
    return (
        attributes.join(totals, "attribute", "left")
        .join(distances, "attribute", "left")
        .select(
            "attribute",
            "kind",
            *(
                expr(
                    f"{side}_gaps / nullif({side}_gaps + total_{side}, 0) AS {side}_gap_share"
                )
                for side in _SIDES
            ),
            when(has_distance, col("unseen_rows")).alias("unseen_rows"),
            "distance",
        )
    )


def _unpivot_attributes(df: DataFrame, kinds: dict[str, str], side: str) -> DataFrame:
    def to_struct(name: str) -> Column:
        pair = (
            (nan_to_null(name), None)
            if kinds[name] == "numeric"
            else (None, as_column(name))
        )
        schema = "struct<attribute: string, number: double, category: string>"
        return struct(*map(lit, (name, *pair))).cast(schema)

    return df.select(lit(side).alias("side"), inline(array(*map(to_struct, kinds))))


def _numeric_drift(counts: DataFrame) -> DataFrame:
    sliced_df = assign_range_slices(counts, ["number"], ["attribute"])
    running_totals = with_running_totals(sliced_df, "number", _SIDES, ["attribute"])
    out_of_range = expr("train = 0 AND running_train IN (0, total_train)")
    return running_totals.groupBy("attribute").agg(
        _count_unseen_rows(out_of_range),
        F.max(_abs_share_difference("running_")).alias("distance"),
    )


def _categorical_drift(counts: DataFrame) -> DataFrame:
    return counts.groupBy("attribute").agg(
        _count_unseen_rows(col("train") == 0),
        (F.sum(_abs_share_difference("")) / 2).alias("distance"),
    )


def _count_unseen_rows(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("intake"))).alias("unseen_rows")


def _abs_share_difference(prefix: str) -> Column:
    train_share, intake_share = (
        try_divide(prefix + side, f"total_{side}") for side in _SIDES
    )
    return F.abs(train_share - intake_share)
