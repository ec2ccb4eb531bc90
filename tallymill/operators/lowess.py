"""Robust locally weighted regression (LOWESS, Cleveland 1979), exact at every distinct x without a pairwise join.

Fitting each x directly from its neighbours takes quadratic time. However, on either side of x the tricube weight is a
polynomial in the neighbour's position, so every weighted sum over a neighbourhood is a linear combination of power
sums over two intervals. These are differences of running sums, which reduces each pass to one distributed sort.

For numerical stability, running sums accumulate outward from the median. Each neighbourhood covers at least half of
the rows and therefore reaches the median, so its sums include only its own rows and lose no precision to distant
outliers.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from tallymill.functions.numbers import to_double_array, ceil_div, floor_div
from tallymill.functions.text import map_values
from tallymill.operators.correlation import Pair, paired_values
from tallymill.operators.joins import join_group_stats
from tallymill.operators.quantiles import exact_quantiles
from tallymill.operators.ranking import with_running_maxima, with_running_sums
from tallymill.runtime.arrays import lists_to_matrix
from tallymill.runtime.scratch import materialize

# Coefficients of the expanded tricube kernel (1 - |u|^3)^3, keyed by power of |u|. The epsilon in the constant term
# prevents rounding error from dominating the weight of a neighbour just inside the boundary.
_TRICUBE = {0: 1 + 1e-9, 3: -3, 6: 3, 9: -1}
# Residuals at or above this multiple of the median absolute residual get zero weight.
_OUTLIER_CUTOFF = 6.0
# Residuals within this tolerance, relative to |y|, are treated as rounding error.
_RESIDUAL_TOLERANCE = 1e-10

# Each distinct x's contribution to the running sums, given its weight w, weighted y and offset from the median.
_POWER_SUMS = {
    "n_weighted": "sign(w)",
    **{f"w{power}": f"w * pow(offset, {power})" for power in range(max(_TRICUBE) + 3)},
    **{
        f"wy{power}": f"wy * pow(offset, {power})" for power in range(max(_TRICUBE) + 2)
    },
}


def lowess(
    df: DataFrame,
    curves: Sequence[Pair],
    span: Fraction = Fraction(2, 3),
    refits: int = 3,
) -> DataFrame:
    """Smooth each (y, x) column pair, returning ``n_rows`` and ``fitted`` for each curve and distinct ``x``.

    Each local regression uses the nearest ``span`` fraction of the rows, which must be at least 1/2. Up to ``refits``
    robustness iterations then downweight rows with large residuals.
    """
    if not Fraction(1, 2) <= span <= 1:
        raise ValueError("span must be between 1/2 and 1")
    pairs = paired_values(df, curves).toDF("curve", "y", "x")
    xy_counts = materialize(
        pairs.groupBy("curve", "x", "y").agg(count("*").alias("n_rows"))
    )
    neighbourhoods = materialize(
        _find_neighbourhoods(xy_counts, Fraction(span).limit_denominator(1000))
    )

    fit = _fit_local_regressions(
        neighbourhoods, xy_counts.withColumn("weight", col("n_rows").cast("double"))
    )
    converged_fits = []
    for _ in range(refits):
        residuals = _compute_residuals(xy_counts, fit)
        cutoffs = _compute_outlier_cutoffs(residuals)
        if not cutoffs:
            break
        needs_refit = col("curve").isin(*cutoffs)
        converged_fits.append(fit.filter(~needs_refit))
        fit = _fit_local_regressions(
            neighbourhoods,
            _apply_robustness_weights(residuals.filter(needs_refit), cutoffs),
        )

    y_names, x_names = (
        lit(list(names))[col("curve")] for names in zip(*curves, strict=True)
    )
    fits = reduce(DataFrame.union, converged_fits, fit)
    return fits.select(
        y_names.alias("y_column"), x_names.alias("x_column"), "x", "n_rows", "fitted"
    )


def _find_neighbourhoods(xy_counts: DataFrame, span: Fraction) -> DataFrame:
    """Return each distinct x with the ``radius`` and bounds of its k nearest neighbours, and its curve's ``median``.

    A value v > x is among the k nearest once x passes the midpoint between v and the row k positions before v. One
    as-of join finds that row, and a second finds the last midpoint at or before each x. Negating the axis handles
    values below x in the same way.
    """
    distinct_x = xy_counts.groupBy("curve", "x").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum(col("y") * col("n_rows")) / F.sum("n_rows")).alias("mean_y"),
    )
    ranked = materialize(
        with_running_sums(
            materialize(distinct_x),
            ["x"],
            {"last": "n_rows"},
            ["curve"],
            {"n": "n_rows"},
        )
    )
    n = col("n")
    last_rank = col("last")
    direction = col("direction")
    signed_x = col("at")
    first_rank = last_rank - col("n_rows") + 1
    k = greatest(floor_div(n * span.numerator, span.denominator), lit(1))

    by = ["curve", "direction"]
    directed = ranked.withColumn("direction", explode(lit([1, -1]))).withColumns(
        {
            "at": direction * col("x"),
            "rank": when(direction == 1, first_rank).otherwise(n - last_rank + 1),
        }
    )
    lagged = _as_of_join(
        directed.select(*by, "at", (col("rank") - k).alias("rank")),
        directed,
        by,
        ["rank"],
        "at",
    )
    # If a midpoint rounds to exactly x, its rounding error breaks the tie in favour of the nearer value.
    midpoint = signed_x / 2 + col("found") / 2
    rounding_error = (signed_x - midpoint) - (midpoint - col("found"))
    midpoints = lagged.withColumns({"midpoint": midpoint, "lost": rounding_error})
    queries = directed.select(
        *by, "x", "n_rows", "mean_y", signed_x.alias("midpoint"), lit(0.0).alias("lost")
    )
    bounds = _as_of_join(queries, midpoints, by, ["midpoint", "lost"], "at").withColumn(
        "reach", direction * col("found")
    )

    x = col("x")
    lower_bound = F.min("reach")
    upper_bound = F.max("reach")
    radius = greatest(x - lower_bound, upper_bound - x)
    neighbourhoods = bounds.groupBy("curve", "x", "n_rows", "mean_y").agg(
        radius.alias("radius"),
        when(x - lower_bound == radius, lower_bound)
        .otherwise(x - radius)
        .alias("left_edge"),
        when(upper_bound - x == radius, upper_bound)
        .otherwise(x + radius)
        .alias("right_edge"),
    )
    curve_medians = ranked.filter(ceil_div(n, 2).between(first_rank, last_rank)).select(
        "curve", x.alias("median")
    )
    return neighbourhoods.join(broadcast(curve_medians), "curve")


def _as_of_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add ``found``, the maximum ``value_col`` among right rows at or before each left row. Nulls sort first."""
    lookup = right.select(
        *by, *order_by, col(value_col).alias("found"), lit(False).alias("_asks")
    )
    combined = left.withColumn("_asks", lit(True)).unionByName(
        lookup, allowMissingColumns=True
    )
    return (
        with_running_maxima(
            materialize(combined), [*order_by, "_asks"], {"found": "found"}, by
        )
        .filter("_asks")
        .drop("_asks")
    )


def _fit_local_regressions(
    neighbourhoods: DataFrame, weighted_xy: DataFrame
) -> DataFrame:
    """Run one LOWESS pass: sort weights with neighbourhood markers, read the running sums at each marker and solve."""
    weights = weighted_xy.groupBy("curve", "x").agg(
        F.sum("weight").alias("w"), F.sum(col("weight") * col("y")).alias("wy")
    )
    # `tie` sorts a marker before (-1) or after (1) rows at the same position. Bounds are exclusive unless radius is 0.
    events_expr = """stack(4,
        'rows', x, 0,
        'left', left_edge, if(radius > 0, 1, -1),
        'centre', x, 1,
        'right', right_edge, if(radius > 0, -1, 1)) AS (kind, at, tie)"""
    point_cols = ["curve", "x", "n_rows", "mean_y", "radius", "median"]
    events = (
        materialize(neighbourhoods.join(weights, ["curve", "x"]))
        .selectExpr("*", events_expr)
        .selectExpr(
            "*",
            "if(at > median OR (at = median AND tie > 0), 1, -1) AS side",
            "at - median AS offset",
        )
        .selectExpr(
            *point_cols,
            "side",
            "kind",
            "side * at AS outward",
            "side * tie AS outward_tie",
            *(
                f"if(kind = 'rows', side * {expr}, 0) AS {name}"
                for name, expr in _POWER_SUMS.items()
            ),
        )
    )
    running_sums = with_running_sums(
        events,
        ["outward", "outward_tie"],
        {name: name for name in _POWER_SUMS},
        ["curve", "side"],
    )
    markers = ("left", "centre", "right")
    point_sums = (
        running_sums.select(
            *point_cols, "kind", to_double_array(_POWER_SUMS).alias("sums")
        )
        .groupBy(point_cols)
        .agg(
            *(
                F.max(when(col("kind") == marker, col("sums"))).alias(marker)
                for marker in markers
            )
        )
    )
    fitted = arrow_udf(_solve_local_regression, "double")(
        col("median") - col("x"), "radius", *markers
    )
    return materialize(
        point_sums.select(
            "curve", "x", "n_rows", coalesce(fitted, "mean_y").alias("fitted")
        )
    )


def _solve_local_regression(
    to_median: pa.Array,
    radius: pa.Array,
    left: pa.Array,
    centre: pa.Array,
    right: pa.Array,
) -> pa.Array:
    """Return each point's fitted value from the power sums at its three markers, or null if all weights are zero."""
    left, centre, right = (
        lists_to_matrix(marker, len(_POWER_SUMS)).T for marker in (left, centre, right)
    )
    # Add the sums on the two sides of x for even powers of |u|, and subtract them for odd powers.
    even, odd = (
        dict(zip(_POWER_SUMS, sums, strict=True))
        for sums in (right - left, right - 2 * centre + left)
    )
    to_median, radius = to_median.to_numpy(), np.where(
        radius.to_numpy() > 0, radius, 1.0
    )

    def compute_moment(
        prefix: str, sums: Mapping[str, np.ndarray], power: int
    ) -> np.ndarray:
        """Compute the weighted sum of u^power by binomial expansion, where u = (neighbour - x) / radius."""
        terms = (
            math.comb(power, k) * sums[f"{prefix}{k}"] * to_median ** (power - k)
            for k in range(power + 1)
        )
        return sum(terms) / radius**power

    def tricube_sum(prefix: str, extra_power: int) -> np.ndarray:
        return sum(
            coef * compute_moment(prefix, odd if k % 2 else even, k + extra_power)
            for k, coef in _TRICUBE.items()
        )

    n_weighted = even["n_weighted"]
    total_weight = np.where(n_weighted > 0, tricube_sum("w", 0), 1.0)
    u, uu, y, uy = (
        tricube_sum(*term) / total_weight
        for term in (("w", 1), ("w", 2), ("wy", 0), ("wy", 1))
    )
    has_slope = (n_weighted > 1) & (uu > u * u)
    slope = np.divide(uy - u * y, uu - u * u, out=np.zeros(len(u)), where=has_slope)
    return pa.array(y - slope * u, mask=n_weighted == 0)


def _compute_residuals(xy_counts: DataFrame, fit: DataFrame) -> DataFrame:
    abs_residual = F.abs(col("y") - col("fitted"))
    fitted = join_group_stats(
        xy_counts, fit.select("curve", "x", "fitted"), ["curve", "x"]
    )
    return fitted.withColumn(
        "value",
        when(abs_residual > _RESIDUAL_TOLERANCE * F.abs("y"), abs_residual).otherwise(
            0.0
        ),
    )


def _compute_outlier_cutoffs(residuals: DataFrame) -> dict[int, float]:
    """Return each curve's zero-weight residual threshold, omitting curves whose median absolute residual is zero."""
    medians = exact_quantiles(
        residuals, {"median": 0.5}, ["curve"], weight="n_rows"
    ).collect()
    return {
        row.curve: _OUTLIER_CUTOFF * row.median for row in medians if row.median > 0
    }


def _apply_robustness_weights(
    residuals: DataFrame, cutoffs: Mapping[int, float]
) -> DataFrame:
    scaled_residual = least(try_divide("value", map_values("curve", cutoffs)), lit(1.0))
    return residuals.withColumn("weight", col("n_rows") * (1 - scaled_residual**2) ** 2)
