"""Column groups and table schemas.

Time is measured by each engine's ``cycle`` counter, starting at 1. ``rul`` is the remaining useful life in
cycles. A higher ``health_index`` is worse: 0 is new and 1 is failed.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SPLITS = ("train", "test")
KEYS = ("engine_id", "cycle")
SETTINGS = ("op_setting_1", "op_setting_2", "op_setting_3")
SENSORS = tuple(f"sensor_{number:02d}" for number in range(1, 22))

# Fields of a raw line, in positional order.
RAW_FIELDS = (*KEYS, *SETTINGS, *SENSORS)

# Sensors that are known not to respond to wear.
CONSTANT_SENSORS = (
    "sensor_01",
    "sensor_05",
    "sensor_06",
    "sensor_10",
    "sensor_16",
    "sensor_18",
    "sensor_19",
)
INFORMATIVE_SENSORS = tuple(
    sensor for sensor in SENSORS if sensor not in CONSTANT_SENSORS
)

# Sensors whose values decrease as an engine degrades; the other informative sensors increase.
FALLING_SENSORS = ("sensor_07", "sensor_08", "sensor_09", "sensor_11", "sensor_15")


def _struct_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_FACT_VALUE_FIELDS = (
    _struct_fields(DoubleType(), "cycle_pct", "rul", "rul_capped", "health_index")
    + _struct_fields(StringType(), "health_stage", "op_regime")
    + _struct_fields(DoubleType(), *SETTINGS, *INFORMATIVE_SENSORS)
)
FACT_VALUES = tuple(field.name for field in _FACT_VALUE_FIELDS)

RAW_LINES = StructType(
    _struct_fields(LongType(), "line_id", "delivery_id")
    + _struct_fields(StringType(), "split", "line_text")
)
LABEL_LINES = StructType(
    _struct_fields(LongType(), "line_id", "delivery_id")
    + _struct_fields(StringType(), "line_text")
)
STAGED_TEXT = StructType(
    _struct_fields(LongType(), "line_id")
    + _struct_fields(StringType(), "split", *RAW_FIELDS)
)
STAGED_READINGS = StructType(
    _struct_fields(LongType(), "row_id", *KEYS)
    + _struct_fields(DoubleType(), *SETTINGS, *SENSORS)
)
TEST_LABELS = StructType(_struct_fields(LongType(), "engine_id", "rul"))

FACT_MART = StructType(_struct_fields(LongType(), *KEYS) + _FACT_VALUE_FIELDS)
TREND_MART = StructType(
    _struct_fields(LongType(), *KEYS)
    + _struct_fields(DoubleType(), "cycle_pct", "rul_capped", *INFORMATIVE_SENSORS)
)

FACT_READINGS = StructType(_struct_fields(LongType(), "reading_id") + FACT_MART.fields)
FACT_UPDATES = StructType(
    _struct_fields(LongType(), "update_id")
    + _struct_fields(TimestampType(), "exported_at")
    + FACT_MART.fields
)
REJECTED_UPDATES = StructType(
    FACT_UPDATES.fields + _struct_fields(StringType(), "outcome")
)
ENGINE_SUMMARY = StructType(
    _struct_fields(LongType(), "engine_id", "max_cycle")
    + _struct_fields(
        DoubleType(), "total_rul", "final_health", "min_health", "mean_health"
    )
    + _struct_fields(StringType(), "primary_regime", "failure_stage")
)
ANOMALY_LOG = StructType(
    _struct_fields(LongType(), "anomaly_id", *KEYS)
    + _struct_fields(StringType(), "anomaly_type", "severity")
    + _struct_fields(TimestampType(), "detected_at")
    + _struct_fields(StringType(), "detail")
)

# Schemas of the Parquet tables in a data directory, keyed by table name.
INPUT_TABLES = {
    "raw_lines": RAW_LINES,
    "label_lines": LABEL_LINES,
    "raw_train": STAGED_READINGS,
    "raw_test": STAGED_READINGS,
    "test_labels": TEST_LABELS,
    "fact_readings": FACT_READINGS,
    "fact_updates": FACT_UPDATES,
    "engine_summary": ENGINE_SUMMARY,
    "anomaly_log": ANOMALY_LOG,
}
