"""Student's t tail probabilities, computed with the Commons Math library bundled with Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, reflect, sqrt, when

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"

# Above this many degrees of freedom, the beta function's argument is so close to 1 that a double
# loses precision, and the corrected normal approximation is more accurate.
_NORMAL_APPROX_MIN_DEGREES = 1_000_000


def two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value for ``t`` with ``dof`` degrees of freedom; null if ``t`` is null."""
    t_squared, half = t * t, lit(0.5)
    z = F.abs(t) * (1 - 0.25 / dof) / sqrt(1 + t_squared / (2 * dof))
    central_prob = _call_special_function(
        "Beta", "regularizedBeta", t_squared / (dof + t_squared), half, dof / 2
    )
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, half
    )
    return (
        when(isnull(t), None)
        .when(
            dof > _NORMAL_APPROX_MIN_DEGREES,
            _call_special_function("Erf", "erfc", z / math.sqrt(2)),
        )
        .when(t_squared < 1, 1 - central_prob)
        .otherwise(tail_prob)
    )


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    result = reflect(lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), lit(method_name), *args)
    return result.cast("double")
