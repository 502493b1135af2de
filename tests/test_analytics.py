"""Tests for analytics sort order, options and measures, using hand-calculated expected values."""

import pytest
from pyspark.sql.functions import col

from tests.support import table, collect_tuples
from wearwatch.operators import anomalies, views
from wearwatch.operators.measures import compute_measures
from wearwatch.operators.star import Selection, StarModel
from wearwatch.queries import dashboard, fleet, quality
from wearwatch.schema import ANOMALY_LOG, ENGINE_SUMMARY, FACT_READINGS


@pytest.fixture
def no_log(spark):
    return table(spark, ANOMALY_LOG, "", [])


@pytest.fixture
def model(spark):
    """Engines 1 and 2 run 40 and 30 cycles, critical from cycle 36. Engine 3 has a summary but no readings."""
    readings = [
        (
            engine_id,
            cycle,
            cycle / 64,
            40.0 - cycle,
            "Critical" if cycle > 35 else "Healthy",
        )
        for engine_id, lifetime in ((1, 40), (2, 30))
        for cycle in range(1, lifetime + 1)
    ]
    engines = [(1, 40, 39.0, "mid_lo"), (2, 60, 59.0, "hi_hi"), (3, 0, 100.0, "mid_lo")]
    return StarModel.of(
        table(
            spark,
            FACT_READINGS,
            "engine_id cycle health_index rul_capped health_stage",
            readings,
        ),
        table(
            spark,
            ENGINE_SUMMARY,
            "engine_id max_cycle total_rul primary_regime",
            engines,
        ),
    )


def test_rapid_degradation_uses_unrounded_delta_over_exactly_five_cycles(spark):
    rows = [(1, 1, 0.25), (1, 6, 0.375), (1, 11, 0.625), (1, 17, 1.0)]
    rows += [(2, 1, 0.3), (2, 6, 0.4), (3, 1, 0.2), (3, 6, 0.3)]

    events_df = anomalies.detect_rapid_degradation(
        table(spark, FACT_READINGS, "engine_id cycle health_index", rows)
    )

    assert sorted(
        collect_tuples(events_df, "engine_id", "cycle", "severity", "detail")
    ) == [
        (1, 6, "WARNING", "Health index rose 12.5% within 5 cycles"),
        (1, 11, "CRITICAL", "Health index rose 25.0% within 5 cycles"),
        (2, 6, "WARNING", "Health index rose 10.0% within 5 cycles"),
    ]


def test_first_only_returns_first_critical_event_per_engine(model, no_log):
    assert anomalies.detect_critical_rul(model.fact, no_log).count() == 25 + 15
    first_events_df = anomalies.detect_critical_rul(model.fact, no_log, first_only=True)
    assert sorted(collect_tuples(first_events_df, "engine_id", "cycle")) == [
        (1, 16),
        (2, 16),
    ]


def test_maintenance_queue_sorts_most_urgent_last_unless_urgent_first(spark, no_log):
    summary_df = table(
        spark,
        ENGINE_SUMMARY,
        "engine_id final_health",
        enumerate([0.81, 0.80, 0.60, None, 0.40]),
    )

    assert collect_tuples(views.maintenance_queue(summary_df, no_log), "engine_id") == [
        (4,),
        (3,),
        (2,),
        (1,),
        (0,),
    ]
    urgent_first_df = views.maintenance_queue(summary_df, no_log, urgent_first=True)
    assert collect_tuples(urgent_first_df, "engine_id", "priority_rank") == [
        (0, 1),
        (1, 2),
        (2, 3),
        (4, 4),
        (3, 4),
    ]


@pytest.mark.parametrize(("look_into_run_in", "first_rate"), [(False, 21), (True, 11)])
def test_first_degradation_rate_depends_on_run_in_lookback(
    model, look_into_run_in, first_rate
):
    rates_df = views.degradation_rate(model.fact, look_into_run_in)

    assert rates_df.first().cycle == 11
    assert collect_tuples(rates_df.dropna(), "cycle", "degradation_rate_10cy")[0] == (
        first_rate,
        0.1563,
    )


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (quality.check_duplicates, lambda row: -row.duplicate_count),
        (quality.check_cycle_gaps, lambda row: row[:2]),
        (quality.check_rul_monotonic, lambda row: row[:2]),
        (quality.check_health_range, lambda row: row[:2]),
        (quality.stage_and_regime_counts, lambda row: (row.column_name, -row.readings)),
        (fleet.health_trajectory, lambda row: row[:2]),
        (
            fleet.sensor_degradation,
            lambda row: (row.life_pct_bucket is not None, row.life_pct_bucket or 0),
        ),
        (fleet.regime_analysis, lambda row: row.avg_rul or 0),
        (fleet.stage_distribution, lambda row: row.avg_rul or 0),
        (fleet.anomaly_summary, lambda row: -row.occurrences),
        (fleet.maintenance_queue, lambda row: row.list_position),
        (dashboard.engines_nearing_failure, lambda row: row.list_position),
    ],
)
def test_query_results_are_sorted(large_spark, odd_dir, query, key):
    keys = [key(row) for row in query(large_spark, odd_dir).collect()]

    assert len(set(keys)) > 1 and keys == sorted(keys)


def test_degradation_rates_are_sorted_by_cycle_within_each_engine(
    spark, large_spark, odd_dir
):
    for session in (spark, large_spark):
        keys = collect_tuples(
            fleet.degradation_rate(session, odd_dir), "engine_id", "cycle"
        )

        assert sorted(keys, key=lambda key: key[0]) == sorted(keys) != []


@pytest.mark.parametrize(
    "query",
    [
        dashboard.engine_health_trend,
        dashboard.engine_sensor_panel,
        dashboard.anomaly_timeline,
    ],
)
def test_engine_filter_returns_rows_sorted_by_cycle(spark, odd_dir, query):
    engine_rows = query(spark, odd_dir, engine_id=6).collect()

    assert set(engine_rows) == set(
        query(spark, odd_dir).filter("engine_id = 6").collect()
    )
    cycles = [row.cycle for row in engine_rows]
    assert cycles == sorted(cycles, key=lambda cycle: (cycle is None, cycle))


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (
            Selection(),
            {
                "total_engines": 3,
                "critical_engines": 1,
                "fleet_risk_pct": 1 / 3,
                "stage_color": "#22c55e",
            },
        ),
        (
            Selection(fact={"health_stage": ["Healthy"]}),
            {"total_engines": 3, "critical_engines": 1},
        ),
        (
            Selection(fact={"health_index": [1 / 64]}),
            {"engines_at_risk": 1, "critical_engines": 0, "avg_rul": 39},
        ),
        (
            Selection(fact={"cycle": [30]}),
            {"degradation_rate_10cy": 10 / 64, "life_elapsed_pct": 50},
        ),
        (
            Selection(fact={"cycle": [20]}),
            {"cycles_to_critical": 28, "cycles_to_critical_text": "28"},
        ),
        (
            Selection(summary={"engine_id": [2]}),
            {"total_engines": 1, "rul_vs_fleet_avg": -7, "engines_at_risk": 0},
        ),
        (
            Selection(summary={"engine_id": [3]}),
            {
                "life_elapsed_pct": 0,
                "fleet_health_score": None,
                "cycles_to_critical_text": "N/A",
            },
        ),
        (
            Selection(summary={"engine_id": []}),
            {"total_engines": 0, "fleet_risk_pct": 0, "stage_color": "#94a3b8"},
        ),
    ],
)
def test_measure_overrides_only_the_filter_on_its_own_column(
    model, selection, expected
):
    assert (
        compute_measures(model, list(expected), selection).first().asDict() == expected
    )


def test_group_by_filters_like_selection_and_scope_cannot_be_overridden(model):
    by_stage_df = compute_measures(
        model,
        ["critical_engines", "engines_at_risk"],
        by=["health_stage", "primary_regime"],
    )
    assert sorted(collect_tuples(by_stage_df)) == [
        ("Critical", "mid_lo", 1, 1),
        ("Healthy", "hi_hi", 0, 0),
        ("Healthy", "mid_lo", 1, 1),
    ]

    low_rul = Selection(summary={"total_rul": col("total_rul") < 50})
    assert collect_tuples(
        compute_measures(model.scoped_to("mid_lo"), ["rul_vs_fleet_avg"], low_rul)
    ) == [(39 - 69.5,)]


def test_group_by_cycle_preserves_ten_cycle_lookback(model):
    by_cycle_df = compute_measures(
        model, ["degradation_rate_10cy", "cycles_to_critical"], by=["cycle"]
    )

    actual = sorted(collect_tuples(by_cycle_df.filter("cycle IN (10, 20, 40)")))
    assert actual == [(10, None, 76), (20, 10 / 64, 28), (40, 10 / 64, 4)]


def test_rejects_unknown_measures_and_invalid_filters(model):
    with pytest.raises(ValueError, match="Unknown measures: speed"):
        compute_measures(model, ["speed"])
    with pytest.raises(TypeError, match="not text"):
        model.sliced(Selection(fact={"health_stage": "Critical"}))


def test_regime_scope_exports_same_engines_in_all_three_tables(spark, odd_dir, folder):
    fact_df = dashboard.regime_scope(spark, odd_dir, folder.path, regime="hi_hi")

    trends_df, summary_df = (
        folder.dataset(name).read() for name in ("sensor_trends", "engine_summary")
    )
    assert set(collect_tuples(summary_df, "primary_regime")) == {("hi_hi",)}
    assert (
        set(collect_tuples(trends_df))
        == set(collect_tuples(fact_df, *trends_df.columns))
        != set()
    )
