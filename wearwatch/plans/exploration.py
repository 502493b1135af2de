"""Exploratory analysis of a newly scored fleet, written as small tables for any plotting tool."""

from functools import partial

from pyspark.sql import DataFrame

from wearwatch.operators import profiling
from wearwatch.sources.folder import Folder


def write_exploration_tables(
    fact: DataFrame, summary: DataFrame, output: Folder, run_id: str | None = None
) -> dict[str, DataFrame]:
    """Overwrite and return the profiling tables used to sanity-check the labels and the health index."""
    builders = {
        "label_stats": partial(profiling.label_stats, fact),
        "lifespan_histogram": partial(profiling.lifespan_histogram, summary),
        "sample_trajectories": partial(profiling.sample_trajectories, fact),
        "sensor_rul_correlation": partial(profiling.sensor_rul_correlation, fact),
        "stage_and_regime_counts": partial(profiling.stage_and_regime_counts, fact),
    }
    return output.publish_all(builders, run_id)
