"""First principal component of the sensors, used to validate the health index weights and directions."""

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import DataFrame

from wearwatch.functions.frames import create_local_df
from wearwatch.functions.moments import moments_of
from wearwatch.schema import FALLING_SENSORS, INFORMATIVE_SENSORS

_SCHEMA = "sensor string, loading double, explained_share double, listed_falling boolean, direction_agrees boolean"

# Loadings below this magnitude are treated as floating-point noise.
_EPSILON = 1e-12


def principal_component(
    fact: DataFrame,
    sensors: Sequence[str] = INFORMATIVE_SENSORS,
    falling_sensors: Collection[str] = FALLING_SENSORS,
) -> DataFrame:
    """Return each non-constant sensor's loading on the leading eigenvector of the correlation matrix.

    Readings with a missing sensor value are excluded. Signs are normalised so the first non-zero loading is positive.
    ``direction_agrees`` is true when having a negative loading matches being listed in ``falling_sensors``.
    """
    moments = moments_of(fact.dropna(subset=list(sensors)), sensors)
    if moments is None or not moments.varies.any():
        return create_local_df(fact.sparkSession, [], _SCHEMA)
    non_constant_idx = np.flatnonzero(moments.varies)
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.correlation()[np.ix_(non_constant_idx, non_constant_idx)]
    )
    first_component = eigenvectors[:, -1]
    is_nonzero = np.abs(first_component) > _EPSILON
    loadings = np.where(
        is_nonzero, first_component * np.sign(first_component[is_nonzero][0]), 0.0
    )
    explained_variance_ratio = float(eigenvalues[-1]) / len(non_constant_idx)
    rows = []
    for index, loading in zip(non_constant_idx, loadings.tolist(), strict=True):
        is_falling = sensors[index] in falling_sensors
        rows.append(
            (
                sensors[index],
                loading,
                explained_variance_ratio,
                is_falling,
                is_falling == (loading < 0),
            )
        )
    return create_local_df(fact.sparkSession, rows, _SCHEMA)
