"""Per-engine exponential wear curves: ``base + gain * exp(steepness * (t - 1))`` for normalised life t in [0, 1].

For a given steepness, the least-squares base and gain follow from three means over the engine's readings, each
a smooth function of steepness. Spark aggregates these at fixed Chebyshev nodes and the optimiser searches their
interpolants, so it needs only one small row per engine rather than the raw readings.
"""

import numpy as np
import pandas as pd
from numpy.polynomial import chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, pandas_udf

from wearwatch.functions import sql_text
from wearwatch.functions.skew import join_engines
from wearwatch.runtime.shipping import register_pickle_by_value
from wearwatch.schema import KEYS

register_pickle_by_value(__name__)

MIN_READINGS = 30
MIN_STEEPNESS, MAX_STEEPNESS = 0.5, 20.0

# Positions in [-1, 1] map to steepness on a square-root scale. Thirty nodes recover an exact curve to within 1e-9.
_CHEBYSHEV_NODES = chebyshev.chebpts1(30)
_SCAN_POINTS = 257
_BISECTION_STEPS = 32


def fit_wear_curves(fact: DataFrame, min_readings: int = MIN_READINGS) -> DataFrame:
    """Fit a least-squares wear curve for each engine with at least ``min_readings`` health indices in [0, 1]."""
    readings = fact.where("health_index BETWEEN 0 AND 1").select(*KEYS, "health_index")
    lifetimes_df = readings.groupBy("engine_id").agg(
        count("*").alias("readings"),
        F.min("cycle").alias("first"),
        F.max("cycle").alias("last"),
    )
    lifetimes_df = lifetimes_df.where(
        f"readings >= {min_readings} AND first < last"
    ).drop("readings")
    time_offset_expr = "(cycle - last) / (last - first)"

    steepness = _position_to_steepness(_CHEBYSHEV_NODES)
    basis_exprs = {
        f"shape_{node}": f"exp({sql_text.double(k)} * before_end)"
        for node, k in enumerate(steepness)
    }
    basis_df = join_engines(readings, lifetimes_df).withColumn(
        "before_end", F.expr(time_offset_expr)
    )
    basis_df = basis_df.withColumns(
        {name: F.expr(expr) for name, expr in basis_exprs.items()}
    )

    def mean_at_nodes(template: str) -> Column:
        return F.expr(
            f"array({', '.join(f'sum({template.format(name)}) / count(*)' for name in basis_exprs)})"
        )

    moments_df = basis_df.groupBy("engine_id", "first", "last").agg(
        avg("health_index").alias("health"),
        mean_at_nodes("{0}").alias("shape"),
        mean_at_nodes("{0} * {0}").alias("square"),
        mean_at_nodes("{0} * health_index").alias("product"),
    )
    fit_curve_udf = pandas_udf(
        _fit_curve_batch, "base double, gain double, steepness double"
    )
    curves_df = moments_df.withColumn(
        "curve", fit_curve_udf("health", "shape", "square", "product")
    )
    curves_df = curves_df.select("engine_id", "first", "last", "curve.*")

    residual_expr = (
        f"base + gain * exp(steepness * ({time_offset_expr})) - health_index"
    )
    fit_metrics = join_engines(readings, curves_df).groupBy(
        "engine_id", "base", "gain", "steepness"
    )
    fit_metrics = fit_metrics.agg(
        count("*").alias("readings"),
        F.expr(f"sqrt(avg(pow({residual_expr}, 2))) AS rmse"),
    )
    return fit_metrics.select(
        "engine_id", "readings", "base", "gain", "steepness", "rmse"
    )


def _position_to_steepness(position: np.ndarray) -> np.ndarray:
    bounds = MIN_STEEPNESS, MAX_STEEPNESS
    return np.clip(np.interp(position, (-1, 1), np.sqrt(bounds)) ** 2, *bounds)


def _fit_curve_batch(
    health: pd.Series, shape: pd.Series, square: pd.Series, product: pd.Series
) -> pd.DataFrame:
    """Fit a batch of engines, maximising explained variance over steepness by grid search and then bisection."""
    mean_health = health.to_numpy()
    node_means, mean_squares, mean_products = (
        np.stack(means.to_numpy()).T for means in (shape, square, product)
    )
    mean_coeffs, var_coeffs, cov_coeffs = (
        np.linalg.solve(
            chebyshev.chebvander(_CHEBYSHEV_NODES, len(_CHEBYSHEV_NODES) - 1), values
        )
        for values in (
            node_means,
            mean_squares - node_means**2,
            mean_products - node_means * mean_health,
        )
    )

    def evaluate(position: np.ndarray, coeffs: np.ndarray) -> np.ndarray:
        return chebyshev.chebval(position, coeffs, tensor=False)

    grid, step = np.linspace(-1, 1, _SCAN_POINTS, retstep=True)
    vandermonde = chebyshev.chebvander(grid, len(_CHEBYSHEV_NODES) - 1)
    best_pos = grid[
        ((vandermonde @ cov_coeffs) ** 2 / (vandermonde @ var_coeffs)).argmax(axis=0)
    ]
    cov_derivative = chebyshev.chebder(cov_coeffs)
    var_derivative = chebyshev.chebder(var_coeffs)
    for _ in range(_BISECTION_STEPS):
        step /= 2
        gain = evaluate(best_pos, cov_coeffs) / evaluate(best_pos, var_coeffs)
        gradient_sign = np.sign(
            gain
            * (
                2 * evaluate(best_pos, cov_derivative)
                - gain * evaluate(best_pos, var_derivative)
            )
        )
        best_pos = np.clip(best_pos + step * gradient_sign, -1, 1)

    gain = evaluate(best_pos, cov_coeffs) / evaluate(best_pos, var_coeffs)
    return pd.DataFrame(
        {
            "base": mean_health - gain * evaluate(best_pos, mean_coeffs),
            "gain": gain,
            "steepness": _position_to_steepness(best_pos),
        }
    )
