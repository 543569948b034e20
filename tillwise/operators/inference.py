"""Per-group correlation, linear regression and t-tests, computed from mergeable moments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    isnotnull,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tillwise.functions.columns import ColumnOrName
from tillwise.functions.numbers import nan_to_null
from tillwise.functions.student_t import two_sided_p_value

SIGNIFICANCE_LEVEL = 0.05
MIN_P_VALUE = 1e-12


def regression_aggregates(x: str, y: str) -> list[Column]:
    """Build the ``pairs``, Pearson ``correlation``, ``slope`` and ``intercept`` aggregates.

    Only rows with both values are used. Correlation requires both columns to vary, and regression
    requires ``x`` to vary. This is checked by comparing min and max, because floating-point error
    can give a constant column a variance slightly above 0.
    """
    xs, ys = nan_to_null(x), nan_to_null(y)
    xs, ys = when(isnotnull(ys), xs), when(isnotnull(xs), ys)
    x_varies = F.min(xs) < F.max(xs)
    y_varies = F.min(ys) < F.max(ys)
    sxx = regr_sxx(ys, xs)
    syy = regr_syy(ys, xs)
    sxy = regr_sxy(ys, xs)
    correlation = when(x_varies & y_varies, try_divide(sxy, sqrt(sxx) * sqrt(syy)))
    slope = when(x_varies, when(y_varies, try_divide(sxy, sxx)).otherwise(0.0))
    return [
        count(xs).alias("pairs"),
        when(F.abs(correlation) > 1, signum(correlation))
        .otherwise(correlation)
        .alias("correlation"),
        slope.alias("slope"),
        (avg(ys) - slope * avg(xs)).alias("intercept"),
    ]


def fit_linear_regressions(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the correlation and least-squares regression of ``y`` on ``x`` for each group."""
    return df.groupBy(*by).agg(*regression_aggregates(x, y))


def fit_pairwise_regressions(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute ``fit_linear_regressions`` for multiple ``(x, y)`` column pairs in a single scan."""
    fits = [
        struct(
            lit(x).alias("x_column"),
            lit(y).alias("y_column"),
            *regression_aggregates(x, y),
        )
        for x, y in pairs
    ]
    return df.agg(array(*fits).alias("fits")).select(inline("fits"))


def predict_linear(x: ColumnOrName) -> Column:
    """Return the prediction at ``x`` using the ``slope`` and ``intercept`` columns."""
    return col("intercept") + col("slope") * nan_to_null(x)


def with_fitted_values(
    df: DataFrame, fit_df: DataFrame, x: str, name: str
) -> DataFrame:
    """Add the fitted value for each row's ``x`` using the single-row regression in ``fit_df``."""
    coefficients = fit_df.select(struct("slope", "intercept")).scalar()
    return df.withColumn(
        name, coefficients["intercept"] + coefficients["slope"] * nan_to_null(x)
    )


def run_t_tests(
    df: DataFrame,
    column: str,
    benchmark: float,
    by: Sequence[str] = (),
    alpha: float = SIGNIFICANCE_LEVEL,
    alongside: Sequence[Column] = (),
) -> DataFrame:
    """Run a two-sided, one-sample t-test of each group's ``mean`` against the benchmark.

    ``t_stat``, ``p_value`` and ``reject`` are null for groups with fewer than two distinct values.
    Extra aggregates in ``alongside`` are computed in the same scan and follow the test columns.
    """
    values = nan_to_null(column)
    n, mean = count(values), avg(values)
    t_stat = try_divide(mean - benchmark, stddev_samp(values) / sqrt(n))
    t_stat = when(F.min(values) < F.max(values), t_stat)
    test_aggregates = [n.alias("n"), mean.alias("mean"), t_stat.alias("t_stat")]
    stats = df.groupBy(*by).agg(*test_aggregates, *alongside)
    results = stats.withColumn(
        "p_value", two_sided_p_value(col("t_stat"), col("n") - 1.0)
    )
    p_value = col("p_value")
    insert_index = len(by) + len(test_aggregates)
    return results.select(
        *stats.columns[:insert_index],
        when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value).alias("p_value"),
        (p_value < alpha).alias("reject"),
        *stats.columns[insert_index:],
    )
