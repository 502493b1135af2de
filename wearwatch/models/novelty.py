"""Multivariate novelty detection using the Mahalanobis distance from a healthy-engine baseline."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wearwatch.functions import sql_text
from wearwatch.functions.frames import create_local_df
from wearwatch.functions.moments import moments_of
from wearwatch.schema import INFORMATIVE_SENSORS

# The 99.9th percentile of the chi-squared distribution with 14 degrees of freedom.
NOVELTY_LIMIT = 36.12

# A correlation matrix with an eigenvalue below this is treated as numerically singular.
_SINGULARITY_TOLERANCE = 1e-11


def fit_baseline(
    fact: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS
) -> DataFrame:
    """Compute each sensor's mean and sample covariances over healthy readings with no missing values.

    The result is empty unless there are more such readings than sensors.
    """
    moments = moments_of(
        fact.filter("health_stage = 'Healthy'").dropna(subset=list(sensors)), sensors
    )
    rows = []
    if moments and moments.rows > len(sensors):
        covariance = (
            moments.scatter
            * np.outer(moments.varies, moments.varies)
            / (moments.rows - 1)
        )
        rows = zip(
            range(len(sensors)),
            sensors,
            moments.mean.tolist(),
            covariance.tolist(),
            strict=True,
        )
    schema = "position int, sensor string, mean double, covariances array<double>"
    return create_local_df(fact.sparkSession, rows, schema)


def score_novelty(
    readings: DataFrame, baseline_df: DataFrame, threshold: float = NOVELTY_LIMIT
) -> DataFrame:
    """Add ``novelty``, the squared Mahalanobis distance from the baseline, and the ``is_novel`` flag.

    Both are null for readings with a missing sensor value, and for every row if the baseline is empty or singular.
    """
    baseline_rows = sorted(baseline_df.collect())
    whitening = _whitening_matrix(baseline_rows)
    if whitening is None:
        scored_df = readings.withColumn("novelty", lit(None).cast("double"))
    else:
        centred_exprs = [
            f"({row.sensor} - {sql_text.double(row.mean)})" for row in baseline_rows
        ]
        whitened_exprs = [
            sql_text.weighted_sum(zip(centred_exprs[: i + 1], row))
            for i, row in enumerate(whitening)
        ]
        scored_df = readings.withColumn(
            "novelty", F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))
        )
    return scored_df.withColumn("is_novel", col("novelty") > threshold)


def _whitening_matrix(baseline_rows: Sequence[Row]) -> np.ndarray | None:
    """Return the lower triangular Cholesky whitening matrix, or ``None`` if the baseline is empty or singular."""
    if not baseline_rows:
        return None
    covariance = np.array([row.covariances for row in baseline_rows])
    std = np.sqrt(np.diag(covariance))
    if not (std > 0).all():
        return None
    correlation = covariance / np.outer(std, std)
    if np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE:
        return None
    return np.linalg.inv(np.linalg.cholesky(correlation)) / std
