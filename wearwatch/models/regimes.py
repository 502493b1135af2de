"""K-means clustering of operating settings into flight regimes, initialised from the regime grid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_distinct, expr

from wearwatch.functions import sql_text
from wearwatch.operators.cleaning import Bounds
from wearwatch.operators.features import REGIME_BINS, compute_finite_ranges
from wearwatch.runtime.scratch import materialize
from wearwatch.schema import SETTINGS

_SCALED_COLUMNS = {setting: f"_scaled_{setting}" for setting in SETTINGS}


def cluster_regimes(readings: DataFrame, max_iterations: int = 50) -> DataFrame:
    """Cluster the readings with three finite settings, adding each cluster's initial grid cell as ``start_regime``.

    Distances use min-max scaled settings, and ties are broken by the smallest cluster name. Each iteration is one
    aggregation over the distinct settings, weighted by reading count. Iteration stops once no assignment changes.
    """
    valid_df = readings.filter(" AND ".join(map(sql_text.is_finite, SETTINGS)))
    points_df = materialize(valid_df.groupBy(*SETTINGS).agg(count("*").alias("weight")))
    scaled_cols = {
        _SCALED_COLUMNS[setting]: expr(_min_max_scale(setting, bounds))
        for setting, bounds in compute_finite_ranges(points_df, SETTINGS).items()
    }
    points_df = points_df.withColumns(scaled_cols)

    assignment = _grid_cell()
    centroids, _ = _update_centroids(points_df, assignment, assignment)
    for _ in range(max_iterations if centroids else 0):
        prev_assignment = assignment
        assignment = _nearest_centroid(centroids)
        centroids, has_changed = _update_centroids(
            points_df, assignment, prev_assignment
        )
        if not has_changed:
            break
    return (
        valid_df.withColumns(scaled_cols)
        .withColumn("start_regime", expr(assignment))
        .drop(*scaled_cols)
    )


def describe_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's reading count, engine count and centroid in unscaled units."""
    centroid_cols = [
        avg(setting).alias(f"centre_{i}") for i, setting in enumerate(SETTINGS, start=1)
    ]
    return clustered_df.groupBy("start_regime").agg(
        count("*").alias("readings"),
        count_distinct("engine_id").alias("engine_count"),
        *centroid_cols,
    )


def _min_max_scale(setting: str, bounds: Bounds | None) -> str:
    if bounds is None or bounds.low == bounds.high:
        return "0D"
    return f"({setting} - {sql_text.double(bounds.low)}) / {sql_text.double(bounds.high - bounds.low)}"


def _grid_cell() -> str:
    def build_bin_expr(setting: str, bins: tuple[str, ...]) -> str:
        cases = " ".join(
            f"WHEN {_SCALED_COLUMNS[setting]} <= {edge} / {len(bins)} THEN '{name}'"
            for edge, name in enumerate(bins[:-1], start=1)
        )
        return f"CASE {cases} ELSE '{bins[-1]}' END"

    return " || '_' || ".join(
        build_bin_expr(setting, bins) for setting, bins in REGIME_BINS.items()
    )


def _nearest_centroid(centroids: dict[str, list[float]]) -> str:
    def squared_distance(centroid: list[float]) -> str:
        coordinates = zip(_SCALED_COLUMNS.values(), centroid, strict=True)
        return " + ".join(
            f"pow({column} - {sql_text.double(value)}, 2)"
            for column, value in coordinates
        )

    candidates = [
        f"struct({squared_distance(centroid)} AS gap, '{name}' AS name)"
        for name, centroid in centroids.items()
    ]
    return f"array_min(array({', '.join(candidates)})).name"


def _update_centroids(
    points_df: DataFrame, assignment: str, prev_assignment: str
) -> tuple[dict[str, list[float]], bool]:
    """Return the weighted centroid of each non-empty cluster, and whether any point was reassigned."""
    weighted_means = ", ".join(
        f"sum({column} * weight) / sum(weight)" for column in _SCALED_COLUMNS.values()
    )
    clusters = (
        points_df.selectExpr(
            "*", f"{assignment} AS cluster", f"{prev_assignment} AS previous"
        )
        .groupBy("cluster")
        .agg(
            expr(f"array({weighted_means}) AS centre"),
            expr("bool_or(cluster != previous) AS moved"),
        )
        .collect()
    )
    return {row.cluster: row.centre for row in clusters}, any(
        row.moved for row in clusters
    )
