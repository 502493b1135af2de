"""A stream's result must not depend on arrival order, batching or restarts."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    SimulatedInterrupt,
    assert_same_rows,
    run_duckdb,
    stop_before_writing,
    collect_tuples,
)
from wearwatch.operators.loading import HAS_NULL_KEY
from wearwatch.queries import streams
from wearwatch.queries.index import cross_check_sql
from wearwatch.schema import INPUT_TABLES
from wearwatch.sources.folder import Folder
from wearwatch.sources.inputs import read_table, stream_table
from wearwatch.streaming import alerts, engines, job

SQL = cross_check_sql()

# Stream name -> (source table, last table written in each micro-batch).
STREAMS = {
    "stream_ingest_raw_lines": ("raw_lines", "tallies"),
    "stream_score_readings": ("raw_test", "scores"),
    "stream_upsert_fact": ("fact_updates", "fact_readings"),
    "stream_rolling_features": ("fact_readings", "features"),
    "stream_maintenance_queue": ("fact_readings", "queue"),
    "stream_cycle_gaps": ("fact_readings", "engines"),
    "stream_rapid_degradation": ("fact_readings", "waiting"),
    "stream_critical_entries": ("fact_readings", "entries"),
    "stream_daily_anomaly_counts": ("anomaly_log", "counts"),
}


class IncrementalSource:
    """A copy of a data directory in which one table arrives in three chunks. Its rows are in random order."""

    def __init__(self, data_dir: str, source: str, folder: Path):
        self.data_dir = str(folder)
        self.target = folder / f"{source}.parquet"
        self.rows = pq.read_table(f"{data_dir}/{source}.parquet")
        self.target.mkdir(parents=True)
        for name in INPUT_TABLES.keys() - {source}:
            (folder / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")

    def deliver(self, chunk_index: int) -> None:
        pq.write_table(
            self.rows[chunk_index::3], self.target / f"{chunk_index}.parquet"
        )


@contextmanager
def stop_when_done():
    """Stub the per-batch scope to fail the stream just before Spark commits the micro-batch."""
    yield
    raise SimulatedInterrupt


@pytest.fixture(scope="module")
def resumed(spark, odd_dir, tmp_path_factory):
    """Run every stream as its files arrive. The second batch fails once before its last write and once after it."""
    root = tmp_path_factory.mktemp("streams")
    sources = {
        name: IncrementalSource(odd_dir, source, root / name)
        for name, (source, _) in STREAMS.items()
    }
    outputs = {name: Folder(spark, f"{root}/{name}/output") for name in STREAMS}

    def deliver(chunk_index):
        for incremental_source in sources.values():
            incremental_source.deliver(chunk_index)

    def run_all():
        with ThreadPoolExecutor(5) as pool:
            return {
                name: pool.submit(
                    getattr(streams, name),
                    spark,
                    sources[name].data_dir,
                    outputs[name].path,
                )
                for name in STREAMS
            }

    deliver(0)
    for future in run_all().values():
        future.result()
    deliver(1)
    last_tables = [last_table for _, last_table in STREAMS.values()]
    for failure_patch in (
        stop_before_writing(*last_tables),
        mock.patch.object(job, "scratch_scope", stop_when_done),
    ):
        with failure_patch:
            assert all(
                isinstance(future.exception(), StreamingQueryException)
                for future in run_all().values()
            )
    deliver(2)
    return {
        name: (future.result(), outputs[name]) for name, future in run_all().items()
    }


@pytest.mark.parametrize("name", STREAMS)
def test_resumed_stream_matches_batch_result(resumed, odd_dir, name):
    assert_same_rows(resumed[name][0].toArrow(), run_duckdb(SQL[name], odd_dir))


def test_every_line_is_staged_or_quarantined_exactly_once(resumed, odd_dir):
    counts, output = resumed["stream_ingest_raw_lines"]

    for split in ("train", "test"):
        valid_rows_sql = f"FROM ({SQL['validate_staged_rows']}) WHERE split = '{split}'"
        expected = run_duckdb(
            f"SELECT * EXCLUDE (split) RENAME (line_id AS row_id) {valid_rows_sql}",
            odd_dir,
        )
        assert_same_rows(output.table(split).read().toArrow(), expected)
    rejected_count = counts.selectExpr("sum(overlong_lines + bad_key_lines)").first()[0]
    assert output.table("quarantine").read().count() == rejected_count


@pytest.mark.parametrize(
    ("name", "rejected"),
    [
        ("stream_score_readings", f"{HAS_NULL_KEY} OR cycle <= 0"),
        ("stream_upsert_fact", HAS_NULL_KEY),
    ],
)
def test_rows_with_invalid_keys_are_quarantined_exactly_once(
    spark, resumed, odd_dir, name, rejected
):
    expected_df = read_table(spark, odd_dir, STREAMS[name][0]).filter(rejected)

    quarantined_df = resumed[name][1].table("quarantine").read()

    assert (
        sorted(collect_tuples(quarantined_df, expected_df.columns[0]))
        == sorted(collect_tuples(expected_df, expected_df.columns[0]))
        != []
    )


def test_state_stays_bounded_for_contiguous_cycles(spark, tmp_path, folder):
    readings = spark.range(1, 601).selectExpr(
        "1L AS engine_id", "id AS cycle", "0.5D AS health_index"
    )
    readings.repartition(3).write.parquet(str(tmp_path / "fact_readings.parquet"))
    stream = stream_table(spark, str(tmp_path), "fact_readings", files_per_batch=1)
    alert_job = alerts.RapidDegradationAlerts(folder / "rises")
    gap_monitor = engines.CycleGapMonitor(folder / "gaps")

    assert alert_job.catch_up(stream).isEmpty()
    assert collect_tuples(gap_monitor.catch_up(stream)) == [(1, 1, 600, 600, 0, 0, 0)]

    assert len(alert_job.alerts.parts()) == 3
    assert (alert_job.waiting.read().count(), gap_monitor.steps.read().count()) == (
        10,
        2,
    )
