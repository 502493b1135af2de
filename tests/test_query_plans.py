"""Tests for the physical plan properties that determine whether a query scales."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import col

from tests.support import get_executed_plan, table
from wearwatch.operators.loading import classify_inserts
from wearwatch.queries import dashboard, fleet, quality
from wearwatch.runtime import sizing
from wearwatch.schema import FACT_READINGS
from wearwatch.sources.inputs import read_table


@pytest.mark.parametrize(
    "query",
    [
        quality.check_cycle_gaps,
        quality.check_rul_monotonic,
        fleet.degradation_rate,
        fleet.alert_episodes,
        fleet.maintenance_queue,
        dashboard.anomaly_timeline,
    ],
)
def test_order_dependent_queries_partition_hot_keys_by_slice(
    large_spark, odd_dir, query
):
    assert re.search(
        r"Exchange (hash|range)partitioning\([^)]*_slice",
        get_executed_plan(query(large_spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "query", [dashboard.engine_detail_cards, dashboard.degradation_rate_10cy]
)
def test_only_latest_readings_per_engine_are_shuffled(large_spark, odd_dir, query):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        get_executed_plan(query(large_spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboard.measures_by_regime,
        dashboard.fleet_overview_cards,
        dashboard.engine_vs_fleet,
        dashboard.sensor_boxplot,
        fleet.stage_distribution,
        fleet.anomaly_critical_rul,
    ],
)
def test_fleet_aggregates_avoid_cross_joins_and_python_udfs(
    large_spark, odd_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|percentile",
        get_executed_plan(query(large_spark, odd_dir)),
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (dashboard.sensor_vs_rul, 0),
        (fleet.anomaly_rapid_degradation, 1),
        (fleet.rebuild_engine_summary, 1),
        (fleet.sensor_stats, 1),
        (dashboard.sensor_heatmap, 1),
    ],
)
def test_readings_are_scanned_once_without_extra_shuffles(
    large_spark, odd_dir, query, shuffles
):
    plan = get_executed_plan(query(large_spark, odd_dir))

    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)


@pytest.mark.parametrize(
    "query",
    [
        dashboard.measures_by_regime,
        dashboard.measures_for_selection,
        dashboard.engine_detail_cards,
    ],
)
def test_all_measures_are_computed_in_two_fact_table_scans(large_spark, odd_dir, query):
    with mock.patch.object(
        sizing, "materialize", wraps=sizing.materialize
    ) as materialize_spy:
        result = query(large_spark, odd_dir)

    plans = [
        get_executed_plan(df)
        for df in (result, *(call.args[0] for call in materialize_spy.call_args_list))
    ]
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*health_index", "".join(plans))) == 2
    )


def test_engine_filter_and_projection_are_pushed_down_to_scan(spark, odd_dir):
    trend = dashboard.engine_health_trend(spark, odd_dir, engine_id=6)
    assert "EqualTo(engine_id,6)" in get_executed_plan(trend)
    assert (
        "ReadSchema: struct<engine_id:bigint,cycle:bigint,health_index:double>"
        in get_executed_plan(trend)
    )

    trajectory = fleet.health_trajectory(spark, odd_dir).where(col("engine_id") == 6)
    assert "EqualTo(engine_id,6)" in get_executed_plan(trajectory)


def test_classify_inserts_uses_aqe_skew_join_for_hot_key(large_spark):
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        large_spark.conf.set(f"spark.sql.adaptive.{setting}", 2000)
    large_spark.conf.set("spark.sql.shuffle.partitions", 32)
    export = large_spark.range(0, 60_000, numPartitions=4).selectExpr(
        "id AS update_id", "1L AS engine_id", "if(id % 3 = 0, 0, id) AS cycle"
    )

    outcomes = classify_inserts(table(large_spark, FACT_READINGS, "", []), export)

    assert outcomes.toPandas().outcome.value_counts().to_dict() == {
        "inserted": 40_001,
        "repeated_key": 19_999,
    }
    assert "skew=true" in get_executed_plan(outcomes)
