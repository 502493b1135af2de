"""Query tests on a minimal fleet with hand-computed expected rows."""

import math

import pytest

from tests import odd_fleet
from tests.support import collect_tuples
from wearwatch.queries.index import all_queries
from wearwatch.schema import INPUT_TABLES

_ = None
NAN, INF = float("nan"), float("inf")

# Engine 1 fails at cycle 31 and engine 2 at cycle 3. Engine 3 is in service, and engine 4 has only a summary.
TABLES = {
    "fact_readings": (
        "reading_id engine_id cycle cycle_pct rul rul_capped health_index health_stage op_regime sensor_02 sensor_03",
        (1, 1, 1, 0.0, 30.0, 30.0, 0.0, "Severe", "lo_lo", 1.0, 5.0),
        (2, 1, 2, 0.125, 29.0, 30.0, 0.5, "Severe", "lo_lo", 1.0, 5.0),
        (3, 1, 6, 0.15, 35.0, 20.0, 0.6, "Critical", "hi_hi", 2.0, 5.0),
        (4, 1, 31, 1.0, 0.0, 0.0, 0.75, "Critical", "lo_lo", 4.0, _),
        (5, 2, 1, 0.125, _, _, _, "Severe", "lo_lo", 2.0, _),
        (6, 2, 2, _, 1.0, 10.0, 1.25, _, _, _, _),
        (7, 2, 3, 1.0, 0.0, 0.0, 1.0, "Critical", "hi_hi", _, _),
        (8, 3, 3, 0.15, 90.0, 90.0, -0.1, "Moderate", "lo_lo", _, _),
    ),
    "fact_updates": (
        "update_id engine_id cycle health_stage sensor_02",
        (1, 1, 1, "Severe", 9.0),
        (2, 1, 1, "Severe", 2.0),
        (3, _, 1, "Severe", 7.0),
        (4, 5, 1, "Severe", 3.0),
        (4, 5, 1, "Severe", 3.0),
        (5, 5, 2, "Early", _),
    ),
    "engine_summary": (
        "engine_id max_cycle total_rul final_health mean_health primary_regime failure_stage",
        (1, 31, 30.25, 0.75, 0.5, "lo_lo", "Critical"),
        (2, 2, 2.25, _, 0.625, _, "critical"),
        (4, 9, _, 0.25, _, "lo_lo", "Severe"),
    ),
    "anomaly_log": (
        "anomaly_id engine_id anomaly_type severity",
        (1, 1, "CRITICAL_RUL", "CRITICAL"),
        (2, 1, "CRITICAL_RUL", "CRITICAL"),
        (3, _, "CRITICAL_RUL", "CRITICAL"),
        (4, 2, _, "WARNING"),
    ),
    "raw_train": (
        "row_id engine_id cycle sensor_02",
        *(
            (row, 1, row, value)
            for row, value in enumerate(
                [-5.0, -4.0, 2.0, 3.0, 3.0, 3.0, 4.0, 10.0, INF, NAN], 1
            )
        ),
        (11, 2, 0, 99.0),
        (12, _, _, 99.0),
        (13, _, 1, 99.0),
    ),
}


def write_fleet(folder, tables):
    records = {
        name: [dict(zip(header.split(), row)) for row in rows]
        for name, (header, *rows) in tables.items()
    }
    return odd_fleet.write_tables(
        folder, {name: records.get(name, []) for name in INPUT_TABLES}
    )


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return write_fleet(tmp_path_factory.mktemp("tiny"), TABLES)


def test_sample_and_top_n_queries_are_limited_to_ten_engines(spark, tmp_path):
    fact = (
        "engine_id cycle rul_capped",
        *((engine, 1, _ if engine == 12 else 5.0) for engine in range(12, 0, -1)),
    )
    data_dir = write_fleet(
        tmp_path,
        {"fact_readings": fact, "engine_summary": ("engine_id", *zip(range(1, 13)))},
    )

    sampled_df, closest_df = (
        all_queries()[name](spark, data_dir)
        for name in ("sample_trajectories", "closest_to_failure")
    )

    assert sorted(collect_tuples(sampled_df, "engine_id")) == list(zip(range(1, 11)))
    assert collect_tuples(closest_df, "engine_id") == list(zip([12, *range(1, 10)]))
