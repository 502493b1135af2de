"""Streaming ingestion jobs for raw lines, live readings and fact updates."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when
from pyspark.sql.types import StructType

from wearwatch.functions.bands import alert_level
from wearwatch.functions.skew import top_per_group
from wearwatch.operators import loading, parsing
from wearwatch.operators.cleaning import (
    clip_to_fences,
    invalid_key_reason,
    filter_valid_readings,
)
from wearwatch.operators.features import Ranges, add_health_index
from wearwatch.runtime.concurrency import run_concurrently
from wearwatch.runtime.scratch import persist_in_scope
from wearwatch.runtime.sizing import repartition_if_needed
from wearwatch.schema import (
    FACT_UPDATES,
    FACT_VALUES,
    KEYS,
    RAW_LINES,
    SPLITS,
    STAGED_READINGS,
)
from wearwatch.sources.folder import Folder
from wearwatch.streaming.job import StreamJob


class RawLineIngest(StreamJob):
    """Parse and validate raw lines, append valid rows to each split's staging table and track per-file counts."""

    # Line counts are stored per engine so that the distinct engine count stays exact.
    _TALLY = (
        "delivery_id long, split string, verdict string, engine_id long, lines long"
    )

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.staged = {split: folder.table(split, STAGED_READINGS) for split in SPLITS}
        self.quarantine = folder.table("quarantine")
        self.tallies = folder.merged_table(
            "tallies", StructType.fromDDL(self._TALLY), self._add_up
        )

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        format_error = expr(
            f"CASE WHEN {parsing.IS_BLANK} THEN 'blank' WHEN {parsing.HAS_TOO_MANY_FIELDS} THEN 'overlong' END"
        )
        typed_df = parsing.coerce_types(
            parsing.split_fields(repartition_if_needed(batch_df, "line_id"))
        )
        classified_df = typed_df.withColumn(
            "verdict", coalesce(format_error, invalid_key_reason(), lit("valid"))
        )
        lines_df = persist_in_scope(
            classified_df.withColumn(
                "line_text", expr("if(verdict = 'valid', NULL, line_text)")
            )
        )
        valid_df = lines_df.filter("verdict = 'valid'").withColumnRenamed(
            "line_id", "row_id"
        )
        rejected_df = lines_df.filter("verdict NOT IN ('valid', 'blank')")
        count_columns = {
            "engine_id": expr("if(verdict = 'valid', engine_id, NULL)"),
            "lines": lit(1),
        }
        writes = [
            *(
                partial(
                    self.staged[split].append, valid_df.filter(col("split") == split)
                )
                for split in SPLITS
            ),
            partial(
                self.quarantine.append,
                rejected_df.selectExpr(*RAW_LINES.names, "verdict AS reason"),
            ),
            partial(
                self.tallies.append, self._add_up(lines_df.withColumns(count_columns))
            ),
        ]
        run_concurrently(
            batch_df.sparkSession, [partial(write, batch_id) for write in writes]
        )

    def result(self) -> DataFrame:
        def count_lines(*verdicts: str) -> Column:
            return F.sum(
                when(col("verdict").isin(*verdicts), col("lines")).otherwise(0)
            )

        grouped_by_file = self.tallies.read().groupBy("delivery_id", "split")
        return grouped_by_file.agg(
            F.sum("lines").alias("line_count"),
            count_lines("blank").alias("blank_lines"),
            count_lines("overlong").alias("overlong_lines"),
            count_lines("bad_cycle", "no_engine").alias("bad_key_lines"),
            count_lines("valid").alias("valid_lines"),
            count("engine_id").alias("engine_count"),
        )

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        grouped_by_engine = counts_df.groupBy(
            "delivery_id", "split", "verdict", "engine_id"
        )
        return grouped_by_engine.agg(F.sum("lines").alias("lines"))


class LiveScores(StreamJob):
    """Score readings against fixed sensor ranges and deduplicate by engine and cycle, keeping the lowest ``row_id``.

    Missing values are skipped rather than imputed, so scoring never has to wait for another reading.
    """

    _SCORE = "engine_id long, cycle long, row_id long, sensors_used long, health_index double, alert_level string"

    def __init__(self, folder: Folder, ranges: Ranges):
        super().__init__(folder)
        self.ranges = ranges
        self.quarantine = folder.table("quarantine")
        deduplicate = partial(top_per_group, keys=KEYS, order=["row_id"])
        self.scores = folder.merged_table(
            "scores", StructType.fromDDL(self._SCORE), deduplicate
        )

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        self.quarantine.append(
            batch_df.withColumn("reason", invalid_key_reason()).filter(
                "reason IS NOT NULL"
            ),
            batch_id,
        )
        scored_df = add_health_index(
            clip_to_fences(filter_valid_readings(batch_df), self.ranges), self.ranges
        )
        deduplicated_df = self.scores.merge(scored_df).withColumn(
            "alert_level", expr(alert_level("health_index"))
        )
        self.scores.append(deduplicated_df, batch_id)

    def result(self) -> DataFrame:
        return self.scores.read()


class FactUpserts(StreamJob):
    """Upsert readings into a fact table, keeping the latest version of each regardless of arrival order.

    Each micro-batch only appends its latest update per key, so its cost is independent of the table size.
    """

    def __init__(self, folder: Folder, initial_df: DataFrame):
        """Open the fact table, initializing it from ``initial_df`` on the first run."""
        super().__init__(folder)
        self.quarantine = folder.table("quarantine")
        self.fact = folder.merged_table("fact_readings", FACT_UPDATES, self._newest)
        if not self.fact.parts():
            self.fact.replace(initial_df)

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        self.quarantine.append(batch_df.filter(loading.HAS_NULL_KEY), batch_id)
        self.fact.append(loading.get_latest_updates(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.fact.read().select(*KEYS, "update_id", *FACT_VALUES)

    @staticmethod
    def _newest(versions_df: DataFrame) -> DataFrame:
        """Return the latest version per key. Updates always supersede base rows, so only updates are ranked."""
        latest_updates_df = loading.get_latest_updates(
            versions_df.filter("update_id IS NOT NULL")
        )
        return loading.upsert_changes(
            versions_df.filter("update_id IS NULL"), latest_updates_df
        )
