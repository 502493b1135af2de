"""Tests for scratch storage, size checks and concurrent actions."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from tests.support import SimulatedInterrupt, get_executed_plan
from wearwatch.functions.skew import find_hot_keys, join_engines
from wearwatch.runtime import sizing
from wearwatch.runtime.concurrency import run_concurrently
from wearwatch.runtime.scratch import materialize, scratch_scope, get_checkpoint_dir
from wearwatch.runtime.session import short_generated_methods


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(unscoped_df)])
        scratch_file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )

    assert not scratch_file.exists() and unscoped_df.count() == 3


def test_codegen_method_limit_is_reset_on_exit_and_respects_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.codegen.hugeMethodLimit"

    with pytest.raises(SimulatedInterrupt), short_generated_methods(session):
        assert session.conf.get(config_key) == "8000"
        raise SimulatedInterrupt
    assert session.conf.get(config_key, None) is None

    session.conf.set(config_key, 20_000)
    with short_generated_methods(session):
        assert session.conf.get(config_key) == "20000"
    assert session.conf.get(config_key) == "20000"


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )

    cluster_session.conf.get.return_value = "hdfs:///checkpoints"
    assert get_checkpoint_dir(cluster_session) == "hdfs:///checkpoints"

    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(50, True), (49, False)])
def test_engines_are_broadcast_only_within_row_limit(large_spark, limit, is_broadcast):
    large_spark.conf.set(sizing.BROADCAST_ROWS.key, limit)
    readings = large_spark.range(500).selectExpr("id % 50 AS engine_id", "id AS cycle")

    joined = join_engines(readings, readings.groupBy("engine_id").count())

    assert (
        "BroadcastExchange" in get_executed_plan(joined)
    ) == is_broadcast and joined.count() == 500


def test_precomputed_counts_give_same_hot_keys_without_reaggregating(large_spark):
    readings = large_spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS engine_id")
    duplicate_key_counts = readings.groupBy("engine_id").count().filter("count > 1")

    with mock.patch.object(readings, "groupBy", side_effect=SimulatedInterrupt):
        hot_keys = find_hot_keys(readings, ["engine_id"], duplicate_key_counts)

    assert hot_keys == find_hot_keys(readings, ["engine_id"]) and hot_keys.values == [
        (0,)
    ]


def test_single_row_group_is_repartitioned_unless_small(spark):
    small_df, large_df = (
        materialize(spark.range(0, row_count, numPartitions=1))
        for row_count in (100, 400_000)
    )

    assert sizing.repartition_if_needed(small_df, "id") is small_df
    assert (
        sizing.repartition_if_needed(large_df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_run_concurrently_raises_failure_after_other_actions_finish(spark):
    counts = []

    with pytest.raises(SimulatedInterrupt):
        run_concurrently(
            spark,
            [
                mock.Mock(side_effect=SimulatedInterrupt),
                lambda: counts.append(spark.range(5).count()),
            ],
        )

    assert counts == [5]
