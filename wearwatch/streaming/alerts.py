"""Streaming jobs that generate and count alerts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from wearwatch.functions.skew import top_per_group
from wearwatch.operators import anomalies
from wearwatch.runtime.scratch import materialize
from wearwatch.runtime.sizing import materialize_if_large
from wearwatch.schema import KEYS
from wearwatch.sources.folder import Folder
from wearwatch.streaming.job import UpsertTable, StreamJob

_SECONDS_PER_DAY = 86_400


class RapidDegradationAlerts(StreamJob):
    """Alert on rapid degradation between two readings five cycles apart, as soon as both arrive in either order.

    Each reading is one side of two comparisons. Matched pairs are dropped from state, leaving about ten unmatched
    rows per engine and gap, whereas a stream-stream join without a watermark would retain every reading. Each
    micro-batch looks up state only for its own unmatched rows, then appends those rows to the state.
    """

    _ALERT = "engine_id long, cycle long, anomaly_type string, severity string, health_rise double"
    _HALF = "engine_id long, cycle long, health_now double, health_before double"

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.alerts = folder.table("alerts", StructType.fromDDL(self._ALERT))
        self.waiting = folder.state_table(
            "waiting", StructType.fromDDL(self._HALF), self._unmatched
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        stack_expr = f"stack(2, cycle, health_index, NULL, cycle + {anomalies.RISE_CYCLES}, NULL, health_index)"
        return stream_df.selectExpr(
            "engine_id", f"{stack_expr} AS (cycle, health_now, health_before)"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        candidates_df = materialize(
            self._compared(batch_df).filter(
                f"is_waiting OR health_rise > {anomalies.WARNING_RISE}D"
            )
        )
        unmatched_df = candidates_df.filter("is_waiting").select(
            *self.waiting.schema.names
        )
        paired_df = self._compared(
            unmatched_df.union(self.waiting.matching(unmatched_df, KEYS))
        )
        # Update the state last so that a replayed batch sees the same unmatched rows.
        self.alerts.append(
            anomalies.filter_rapid_rises(candidates_df.union(paired_df)), batch_id
        )
        self.waiting.append(unmatched_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    @staticmethod
    def _compared(df: DataFrame) -> DataFrame:
        return df.groupBy(*KEYS).agg(
            expr("max(health_now) AS health_now"),
            expr("max(health_before) AS health_before"),
            expr("max(health_now) - max(health_before) AS health_rise"),
            expr("count(*) = 1 AS is_waiting"),
        )

    def _unmatched(self, df: DataFrame) -> DataFrame:
        return self._compared(df).filter("is_waiting").select(*df.columns)


class CriticalRulAlerts(StreamJob):
    """Maintain one alert per engine for its first critical reading, unless the anomaly log already covers it."""

    _ALERT = "engine_id long, cycle long, rul_capped double, health_index double"

    def __init__(self, folder: Folder, log: DataFrame):
        super().__init__(folder)
        self.cover = materialize_if_large(anomalies.get_critical_log_coverage(log))
        get_earliest_per_engine = partial(
            top_per_group, keys=["engine_id"], order=["cycle"]
        )
        self.entries = folder.merged_table(
            "entries", StructType.fromDDL(self._ALERT), get_earliest_per_engine
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(anomalies.IN_CRITICAL_ZONE).select(
            *self.entries.schema.names
        )

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        candidates_df = self.entries.merge(batch_df).join(
            self.cover, "engine_id", "left"
        )
        self.entries.append(candidates_df.filter(anomalies.IS_NOT_LOGGED), batch_id)

    def result(self) -> DataFrame:
        return self.entries.read()


class DailyAnomalyCounts(StreamJob):
    """Maintain exact counts of logged anomalies and distinct affected engines per UTC day, type and severity."""

    _GROUP = ("detected_on", "anomaly_type", "severity")
    _GROUP_COLUMNS = "detected_on date, anomaly_type string, severity string"

    def __init__(self, folder: Folder):
        super().__init__(folder)
        state_schema = StructType.fromDDL(
            f"{self._GROUP_COLUMNS}, engine_id long, occurrences long"
        )
        self.per_engine = folder.state_table("per_engine", state_schema, self._add_up)
        output_ddl = f"{self._GROUP_COLUMNS}, occurrences long, engines_affected long"
        self.counts = UpsertTable(folder, "counts", output_ddl, self._GROUP)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Casting to date would use the session time zone rather than UTC.
        utc_date_expr = f"date_from_unix_date(int(floor(unix_seconds(detected_at) / {_SECONDS_PER_DAY})))"
        return stream_df.filter("detected_at IS NOT NULL").selectExpr(
            f"{utc_date_expr} AS detected_on",
            "anomaly_type",
            "severity",
            "engine_id",
            "1 AS occurrences",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        self.per_engine.append(self._add_up(batch_df), batch_id)
        updated_groups = self.per_engine.touched_by(batch_id, self._GROUP).groupBy(
            *self._GROUP
        )
        agg_exprs = [
            F.sum("occurrences").alias("occurrences"),
            count("engine_id").alias("engines_affected"),
        ]
        self.counts.upsert(updated_groups.agg(*agg_exprs), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*self._GROUP, "engine_id").agg(
            F.sum("occurrences").alias("occurrences")
        )
