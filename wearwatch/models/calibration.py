"""Calibration of the health index to remaining useful life (RUL) in cycles."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from wearwatch.operators.labels import capped, last_readings
from wearwatch.runtime.scratch import materialize


def calibrate(scored_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Fit a non-increasing mapping from each labelled engine's latest health index to its RUL.

    The isotonic regression is fitted on one weighted point per distinct health index. The index is clamped and
    rounded to four decimals, so the number of points is bounded regardless of fleet size.
    """
    latest_df = last_readings(
        scored_df.select("row_id", "engine_id", "cycle", "health_index")
    )
    labelled_df = latest_df.join(labels_df, "engine_id").dropna(
        subset=["health_index", "rul"]
    )
    training_df = materialize(
        labelled_df.groupBy("health_index").agg(
            count("*").alias("engine_count"), avg(capped(col("rul"))).alias("mean_rul")
        )
    )
    isotonic = IsotonicRegression(
        featuresCol="health_index",
        labelCol="mean_rul",
        weightCol="engine_count",
        predictionCol="calibrated_rul",
        isotonic=False,
    )
    return isotonic.fit(training_df).transform(training_df)
