"""Streaming jobs that maintain per-engine state: rolling features, maintenance priority and missing cycles."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lag
from pyspark.sql.types import StructType

from wearwatch.functions.bands import with_priority
from wearwatch.functions.series import Series
from wearwatch.functions.skew import top_per_group
from wearwatch.operators.anomalies import count_anomalies_per_engine
from wearwatch.operators.summary import last_known
from wearwatch.runtime.scratch import materialize
from wearwatch.runtime.sizing import materialize_if_large
from wearwatch.schema import FACT_READINGS, INFORMATIVE_SENSORS, KEYS
from wearwatch.settings import DEFAULTS
from wearwatch.sources.folder import Folder
from wearwatch.streaming.job import UpsertTable, StreamJob


class RollingFeatures(StreamJob):
    """Maintain rolling sensor statistics as of each engine's latest cycle. State holds its most recent readings."""

    def __init__(
        self, folder: Folder, window_sizes: Sequence[int] = DEFAULTS.rolling_spans
    ):
        super().__init__(folder)
        self.spans = window_sizes
        self.latest = partial(
            top_per_group,
            keys=["engine_id"],
            order=[desc("cycle")],
            count=max(window_sizes),
        )
        state_schema = StructType(
            [FACT_READINGS[name] for name in (*KEYS, *INFORMATIVE_SENSORS)]
        )
        self.tails = folder.state_table("last_readings", state_schema, self.latest)
        stats_ddl = ", ".join(
            f"roll{size}_mean double, roll{size}_std double" for size in window_sizes
        )
        output_ddl = f"engine_id long, sensor string, last_cycle long, {stats_ddl}"
        self.features = UpsertTable(
            folder, "features", output_ddl, ["engine_id", "sensor"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.tails.schema.names)

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        self.tails.append(self.latest(batch_df), batch_id)
        recent_df = self.latest(
            self.tails.touched_by(batch_id, ["engine_id"]), rank_as="age"
        )
        unpivoted_df = recent_df.unpivot(
            [*KEYS, "age"], list(INFORMATIVE_SENSORS), "sensor", "value"
        )
        agg_exprs = ["max(cycle) AS last_cycle"]
        for size in self.spans:
            value_expr = f"if(age <= {size}, value, NULL)"
            agg_exprs.append(f"avg({value_expr}) AS roll{size}_mean")
            agg_exprs.append(
                f"if(min({value_expr}) < max({value_expr}), std({value_expr}), 0D) AS roll{size}_std"
            )
        self.features.upsert(
            unpivoted_df.groupBy("engine_id", "sensor").agg(*map(expr, agg_exprs)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.features.read()


class LiveMaintenanceQueue(StreamJob):
    """Track each engine's latest known health and stage, by cycle, and derive its maintenance priority."""

    output_mode = "update"
    _COLUMNS = (
        "engine_id long, readings long, last_cycle long, latest_health double, latest_stage string, "
        "anomaly_count long, priority_rank long, maintenance_window string"
    )

    def __init__(self, folder: Folder, log: DataFrame):
        super().__init__(folder)
        self.logged = materialize_if_large(count_anomalies_per_engine(log))
        self.queue = UpsertTable(folder, "queue", self._COLUMNS, ["engine_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy("engine_id").agg(
            count("*").alias("readings"),
            F.max("cycle").alias("last_cycle"),
            last_known("health_index").alias("latest_health"),
            last_known("health_stage").alias("latest_stage"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        # Force evaluation: Spark updates its state store only if the batch is computed, and a replay skips the write.
        updates_df = (
            materialize(batch_df)
            .join(self.logged, "engine_id", "left")
            .fillna({"anomaly_count": 0})
        )
        self.queue.upsert(with_priority(updates_df, "latest_health"), batch_id)

    def result(self) -> DataFrame:
        return self.queue.read()


class CycleGapMonitor(StreamJob):
    """Track each engine's missing cycles, closing gaps as late readings arrive.

    Each reading emits a coverage delta of +1 at its cycle and -1 at the next. Deltas of consecutive readings
    cancel out regardless of arrival order, so the state holds only the two boundaries of each contiguous range.
    """

    _COLUMNS = (
        "engine_id long, first_cycle long, last_cycle long, complete_through long, open_gaps long, "
        "absent_cycles long, longest_gap long"
    )

    def __init__(self, folder: Folder):
        super().__init__(folder)
        state_schema = StructType.fromDDL("engine_id long, cycle long, step long")
        self.steps = folder.state_table("coverage_steps", state_schema, self._net)
        self.engines = UpsertTable(folder, "engines", self._COLUMNS, ["engine_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            "engine_id", "stack(2, cycle, 1, cycle + 1, -1) AS (cycle, step)"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        self.steps.append(self._net(batch_df), batch_id)
        boundaries = (
            Series.of(
                self.steps.touched_by(batch_id, ["engine_id"]), ["engine_id"], ["cycle"]
            )
            .sums(running={"coverage": col("step")})
            .look_back(1, lambda window: {"previous": lag("cycle").over(window)})
        )
        # Coverage rising from zero marks the end of a gap that began at the previous boundary.
        gaps_df = boundaries.rows.withColumn(
            "gap_start", expr("if(coverage = step, previous, NULL)")
        )
        gap_stats_df = gaps_df.groupBy("engine_id").agg(
            expr("min(cycle) AS first_cycle"),
            expr("max(cycle) - 1 AS last_cycle"),
            expr("coalesce(min(gap_start), max(cycle)) - 1 AS complete_through"),
            expr("count(gap_start) AS open_gaps"),
            expr("coalesce(sum(cycle - gap_start), 0) AS absent_cycles"),
            expr("coalesce(max(cycle - gap_start), 0) AS longest_gap"),
        )
        self.engines.upsert(gap_stats_df, batch_id)

    def result(self) -> DataFrame:
        return self.engines.read()

    @staticmethod
    def _net(deltas_df: DataFrame) -> DataFrame:
        return (
            deltas_df.groupBy(*KEYS)
            .agg(F.sum("step").alias("step"))
            .filter("step != 0")
        )
