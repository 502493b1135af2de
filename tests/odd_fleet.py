"""Synthetic test data for a small fleet, covering every kind of data quality issue the tables may contain.

The data is skewed: one test rig has about a third of the readings, and one of its cycles has dozens of duplicates.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wearwatch.schema import (
    CONSTANT_SENSORS,
    FACT_VALUES,
    FALLING_SENSORS,
    INPUT_TABLES,
    RAW_FIELDS,
    SENSORS,
    SETTINGS,
)

TEST_RIG_ENGINE_ID = 900
_ENGINE_LIFETIMES = {
    -3: 45,
    1: 1,
    2: 2,
    3: 31,
    4: 64,
    5: 130,
    6: 150,
    7: 90,
    8: 12,
    9: 70,
    10: 55,
    11: 33,
    TEST_RIG_ENGINE_ID: 360,
}
_OPERATING_CONDITIONS = [
    (2, 0.1, 60),
    (3, 0.7, 70),
    (16, 0.2, 80),
    (20, 0.8, 88),
    (26, 0.4, 92),
    (31, 0.7, 97),
]
_THRESHOLDS = [0.0, 0.3, 0.4, 0.5, 0.55, 0.6, 0.75, 0.8, 1.0, -0.25, 1.5]
_EDGE_CASE_NAMES = [
    "",
    "critical",
    "Severe ",
    " Healthy",
    "Sévère",
    "ALL",
    "MID_LO",
    'a "b",\nc',
    "d\r\ne\\",
    "😀",
]
_STAGES = ["Critical", "Severe", "Moderate", "Moderate", "Early", "Healthy"]
_REGIMES = ["lo_lo", "lo_hi", "mid_lo", "mid_lo", "mid_hi", "hi_lo", "hi_hi"]
_EDGE_CASE_FIELDS = [
    *(
        "NA",
        "NaN",
        "1,5",
        "7.2d",
        "1f",
        "0x1F",
        "0x1p3",
        "１２",
        "1\u00a02",
        "5\u2028",
        "1_0",
        ".",
        "-",
        "1e",
    ),
    *(
        '"',
        '""',
        'a"b',
        "\\",
        "#",
        "null",
        "+3.1",
        ".5",
        "5.",
        "1E+02",
        "-INF",
        "Infinity",
        "1e999",
    ),
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table in random order."""
    rng = random.Random(seed)
    train = _generate_staged_rows(rng, share_seen=1.0)
    test = _generate_staged_rows(rng, share_seen=0.7)
    tables = {
        "raw_train": train,
        "raw_test": test,
        "raw_lines": _generate_raw_lines(rng, train, test),
        "label_lines": _generate_label_lines(rng),
        "test_labels": [
            {
                "engine_id": engine_id,
                "rul": None if engine_id == 3 else lifetime - math.ceil(0.7 * lifetime),
            }
            for engine_id, lifetime in {**_ENGINE_LIFETIMES, 77: 500}.items()
            if engine_id != 4
        ],
        "fact_readings": _generate_fact_rows(rng),
        "fact_updates": _generate_updates(rng),
        "engine_summary": _generate_summary_rows(rng),
        "anomaly_log": _generate_log_rows(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _maybe_replace(
    rng: random.Random, value: object, probability: float, replacements: list
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_measurements(rng: random.Random, wear: float) -> dict[str, float]:
    condition = rng.choice(_OPERATING_CONDITIONS)
    values = {
        name: round(rng.gauss(mean, 0.04 * mean), 2)
        for name, mean in zip(SETTINGS, condition)
    }
    for sensor_number, sensor in enumerate(SENSORS, start=1):
        drift = 0.0 if sensor in CONSTANT_SENSORS else rng.gauss(wear, 0.08)
        gain = 0.01 if sensor == "sensor_13" else -3 if sensor in FALLING_SENSORS else 3
        values[sensor] = round(sensor_number * (100.1 + gain * drift), 2)
    return values


def _compute_wear(cycle: int, lifetime: int) -> float:
    return math.exp((cycle - lifetime) / 60)


def _generate_staged_rows(rng: random.Random, share_seen: float) -> list[dict]:
    rows = []
    for engine_id, lifetime in _ENGINE_LIFETIMES.items():
        for cycle in range(1, math.ceil(share_seen * lifetime) + 1):
            num_copies = (
                70
                if (engine_id, cycle) == (TEST_RIG_ENGINE_ID, 100)
                else _maybe_replace(rng, 1, 0.06, [0, 2])
            )
            for _ in range(num_copies):
                bad_values = [None, None, math.nan, math.inf, -math.inf, -9999.0, 0.0]
                measurements = _generate_measurements(
                    rng, _compute_wear(cycle, lifetime)
                )
                row = {
                    name: _maybe_replace(rng, value, 0.04, bad_values)
                    for name, value in measurements.items()
                }
                sensor_outages = {
                    "sensor_02": engine_id == TEST_RIG_ENGINE_ID
                    and (cycle < 90 or 120 < cycle < 240),
                    "sensor_03": engine_id in (4, 6),
                    "sensor_04": engine_id == TEST_RIG_ENGINE_ID,
                    "sensor_05": True,
                    "sensor_20": True,
                }
                row |= {
                    name: None
                    for name, is_missing in sensor_outages.items()
                    if is_missing
                }
                row["sensor_21"] = _maybe_replace(
                    rng, row["sensor_21"], 0.35, [math.inf]
                )
                row["engine_id"] = _maybe_replace(rng, engine_id, 0.01, [None])
                row["cycle"] = _maybe_replace(rng, cycle, 0.02, [None, 0, -999])
                rows.append(row)
    row_ids = rng.sample(range(1, 3 * len(rows)), len(rows))
    return [{"row_id": row_id, **row} for row_id, row in zip(row_ids, rows)]


def _generate_raw_lines(
    rng: random.Random, train: list[dict], test: list[dict]
) -> list[dict]:
    lines = []
    for split, rows in (("train", train), ("test", test)):
        for row in rows:
            fields = [
                _maybe_replace(rng, str(row[name]), 0.01, _EDGE_CASE_FIELDS)
                for name in RAW_FIELDS
            ]
            for i in (0, 1):
                key_variants = [
                    f"{fields[i]}.0",
                    f"{fields[i]}.5",
                    f"00{fields[i]}",
                    "1e20",
                    "0.5",
                    "inf",
                ]
                fields[i] = _maybe_replace(rng, fields[i], 0.05, key_variants)
            fields = _maybe_replace(
                rng,
                fields,
                0.04,
                [fields[:1], fields[:9], fields + ["7"], fields * 40, RAW_FIELDS],
            )
            text = rng.choice([" ", " ", "\t", "  ", " \x0b\x0c"]).join(fields)
            text = _maybe_replace(
                rng, text, 0.1, [None, "", " \t\r", f"  {text} \r", "\u00a0"]
            )
            delivery_id = 1 if row["engine_id"] in (5, 7) else 2
            lines.append(
                {
                    "line_id": 2 * len(lines),
                    "delivery_id": delivery_id,
                    "split": split,
                    "line_text": text,
                }
            )
    return lines


def _generate_label_lines(rng: random.Random) -> list[dict]:
    edge_cases = [
        None,
        "",
        " \r",
        " 17 \r",
        "89.0",
        "89.5",
        "ninety",
        "-4",
        "1 2",
        "1" * 16,
        "５",
        "7\u2028",
    ]
    return [
        {
            "line_id": line_id,
            "delivery_id": delivery_id,
            "line_text": _maybe_replace(rng, str(line_id), 0.4, edge_cases),
        }
        for line_id, delivery_id in enumerate([1] * 4 + [2] * 50 + [3] * 3)
    ]


def _generate_reading(
    rng: random.Random, engine_id: int, cycle: int, lifetime: int
) -> dict:
    rul = float(_maybe_replace(rng, lifetime - cycle, 0.02, [lifetime]))
    health_index = round(
        0.1 + 0.7 * _compute_wear(cycle, lifetime) + rng.gauss(0, 0.03), 4
    )
    row = _generate_measurements(rng, _compute_wear(cycle, lifetime)) | {
        "cycle_pct": _maybe_replace(
            rng, round(cycle / lifetime, 4), 0.02, [0.125, 0.025, 0.975]
        ),
        "rul": rul,
        "rul_capped": min(rul, 125.0),
        "health_index": _maybe_replace(
            rng, health_index, 0.04 if engine_id % 2 else 0.0, _THRESHOLDS
        ),
        "health_stage": _maybe_replace(
            rng, _STAGES[min(max(int(rul), 0) // 25, 5)], 0.03, _EDGE_CASE_NAMES
        ),
        "op_regime": _maybe_replace(rng, rng.choice(_REGIMES), 0.02, _EDGE_CASE_NAMES),
    }
    row["op_setting_1"] = _maybe_replace(
        rng, row["op_setting_1"], 0.01, [math.inf, -math.inf]
    )
    values = {
        name: None if engine_id == 8 else _maybe_replace(rng, row[name], 0.02, [None])
        for name in FACT_VALUES
    }
    return {"engine_id": engine_id, "cycle": cycle, **values}


def _generate_fact_rows(rng: random.Random) -> list[dict]:
    rows = []
    for engine_id, observed_cycles in _ENGINE_LIFETIMES.items():
        # The test rig's cycle counter is never reset and crosses 4,096 during the observation period.
        start = 3900 if engine_id == TEST_RIG_ENGINE_ID else -2 if engine_id == 9 else 0
        lifetime = (
            start
            + observed_cycles
            + (0 if engine_id % 3 == 0 else 20 * (engine_id % 7))
        )
        cycles = [
            cycle
            for cycle in range(start + 1, start + observed_cycles + 1)
            if rng.random() > 0.05
        ]
        rows += [
            _generate_reading(rng, engine_id, cycle, lifetime)
            for cycle in cycles
            if not 4000 < cycle < 4030
        ]
    return [{"reading_id": 3 * i + 5, **row} for i, row in enumerate(rows)]


def _generate_updates(rng: random.Random) -> list[dict]:
    rows = []
    for update_id in range(1, 200):
        engine_id, cycle = rng.choice(
            [
                (TEST_RIG_ENGINE_ID, 3950),
                (TEST_RIG_ENGINE_ID, 5000),
                *[(rng.choice([3, 7, 8, 50]), 0)] * 4,
            ]
        )
        row = _generate_reading(rng, engine_id, cycle or rng.randint(1, 50), 6000)
        row |= {
            key: _maybe_replace(rng, row[key], 0.05, [None])
            for key in ("engine_id", "cycle")
        }
        exported_at = _maybe_replace(
            rng, datetime(2026, 1, rng.randint(1, 3), tzinfo=UTC), 0.2, [None]
        )
        num_copies = 60 if update_id == 9 else _maybe_replace(rng, 1, 0.1, [2])
        rows += [
            {"update_id": update_id, "exported_at": exported_at, **row}
        ] * num_copies
    return rows


def _generate_summary_rows(rng: random.Random) -> list[dict]:
    rows = []
    for engine_id in [*(set(_ENGINE_LIFETIMES) - {5}), *range(20, 50)]:
        row = {
            "max_cycle": _ENGINE_LIFETIMES.get(engine_id, 0)
            + rng.choice([-1, 0, 0, 1]),
            "total_rul": float(rng.randrange(0, 301, 10)),
            "final_health": _maybe_replace(
                rng, round(rng.random(), 4), 0.5, _THRESHOLDS
            ),
            "min_health": rng.random(),
            "mean_health": rng.random(),
            "primary_regime": _maybe_replace(
                rng, rng.choice(["mid_lo", "hi_hi"]), 0.15, _EDGE_CASE_NAMES
            ),
            "failure_stage": _maybe_replace(
                rng, rng.choice(_STAGES[:4]), 0.15, _EDGE_CASE_NAMES
            ),
        }
        rows.append(
            {
                "engine_id": engine_id,
                **{name: _maybe_replace(rng, row[name], 0.1, [None]) for name in row},
            }
        )
    return rows


def _generate_log_rows(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(240):
        engine_id, cycle = rng.choice(
            [
                (TEST_RIG_ENGINE_ID, 4250),
                (rng.choice([2, 6, 7, 21, 99]), rng.randint(1, 150)),
            ]
        )
        row = {
            "engine_id": engine_id,
            "cycle": cycle,
            "anomaly_type": rng.choice(
                ["RAPID_DEGRADATION"] * 5 + ["CRITICAL_RUL", "critical_rul "]
            ),
            "severity": rng.choice(["WARNING", "CRITICAL"]),
            "detected_at": datetime(2025, 3, 1, tzinfo=UTC)
            + timedelta(hours=rng.randrange(96)),
            "detail": rng.choice(_EDGE_CASE_NAMES),
        }
        rows.append(
            {
                "anomaly_id": 2 * i,
                **{name: _maybe_replace(rng, row[name], 0.05, [None]) for name in row},
            }
        )
    return rows
