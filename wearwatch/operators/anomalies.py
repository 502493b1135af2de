"""Rule-based anomaly detection and alert analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    format_string,
    lag,
    lit,
    when,
)

from wearwatch.functions import bands
from wearwatch.functions.rounding import round_half_away
from wearwatch.functions.series import add_row_numbers, with_cycle_lags
from wearwatch.functions.skew import join_engines
from wearwatch.operators.cleaning import build_engine_series
from wearwatch.operators.loading import get_max_id
from wearwatch.runtime.sizing import materialize_if_large
from wearwatch.schema import ANOMALY_LOG, KEYS

RAPID_DEGRADATION = "RAPID_DEGRADATION"
CRITICAL_RUL = "CRITICAL_RUL"

# Lookback in cycles for the health index rise, and the thresholds above which it is a warning or critical.
RISE_CYCLES = 5
WARNING_RISE, CRITICAL_RISE = 0.10, 0.20

IN_CRITICAL_ZONE = f"rul_capped < {bands.CRITICAL_RUL}"
IS_NOT_LOGGED = "covered_from IS NULL OR cycle < covered_from"

# Detail messages that the two rules write to the anomaly log.
_RISE_DETAIL = f"Health index rose %.1f%% within {RISE_CYCLES} cycles"
_CRITICAL_DETAIL = (
    f"Engine RUL below {bands.CRITICAL_RUL} cycles — immediate maintenance required"
)


def add_health_rise(readings: DataFrame) -> DataFrame:
    """Add ``health_rise``: the unrounded change from exactly five cycles earlier, or null if that cycle is missing."""
    lagged_df = with_cycle_lags(readings, "health_index", {"_earlier": RISE_CYCLES})
    return lagged_df.withColumn("health_rise", expr("health_index - _earlier")).drop(
        "_earlier"
    )


def filter_rapid_rises(rises_df: DataFrame) -> DataFrame:
    """Filter to rows whose ``health_rise`` exceeds the warning threshold, and add the anomaly type and severity."""
    rise = col("health_rise")
    return rises_df.filter(rise > WARNING_RISE).select(
        *KEYS,
        lit(RAPID_DEGRADATION).alias("anomaly_type"),
        when(rise > CRITICAL_RISE, "CRITICAL").otherwise("WARNING").alias("severity"),
        rise,
    )


def detect_rapid_degradation(fact: DataFrame) -> DataFrame:
    """Return an event for each reading whose health index rise exceeds the warning threshold."""
    rises_df = filter_rapid_rises(
        add_health_rise(fact.select(*KEYS, "health_index").dropna())
    )
    detail = format_string(_RISE_DETAIL, expr(round_half_away("health_rise * 100", 1)))
    return rises_df.withColumn("detail", detail).drop("health_rise")


def get_critical_log_coverage(log: DataFrame) -> DataFrame:
    """Return each engine's earliest logged critical RUL cycle as ``covered_from``."""
    logged_df = log.filter(col("anomaly_type") == CRITICAL_RUL).dropna(
        subset=list(KEYS)
    )
    return logged_df.groupBy("engine_id").agg(F.min("cycle").alias("covered_from"))


def detect_critical_rul(
    fact: DataFrame, log: DataFrame, first_only: bool = False
) -> DataFrame:
    """Return events for critical readings not covered by the log, or only the first per engine if ``first_only``."""
    critical_df = fact.filter(IN_CRITICAL_ZONE).select(*KEYS)
    unlogged_df = join_engines(
        critical_df, get_critical_log_coverage(log), "left"
    ).filter(IS_NOT_LOGGED)
    if first_only:
        unlogged_df = unlogged_df.groupBy("engine_id").agg(
            F.min("cycle").alias("cycle")
        )
    return unlogged_df.select(
        *KEYS,
        lit(CRITICAL_RUL).alias("anomaly_type"),
        lit("CRITICAL").alias("severity"),
        lit(_CRITICAL_DETAIL).alias("detail"),
    )


def build_new_log_rows(
    fact: DataFrame, log: DataFrame, skip_logged: bool = False
) -> DataFrame:
    """Run both anomaly rules and assign each event an ID and a detection timestamp.

    IDs continue from the log's maximum, with rapid degradation events first. That rule does not check the log,
    so every run emits its events again unless ``skip_logged`` is set.
    """
    degradation_df = detect_rapid_degradation(fact)
    if skip_logged:
        join_keys = [*KEYS, "anomaly_type"]
        degradation_df = degradation_df.join(
            log.select(*join_keys).distinct(), join_keys, "left_anti"
        )
    events_df = materialize_if_large(
        degradation_df.unionByName(detect_critical_rul(fact, log))
    )
    order_cols = [col("anomaly_type") != RAPID_DEGRADATION, *KEYS]
    numbered_df = add_row_numbers(
        events_df, order_cols, "anomaly_id", after=get_max_id(log, "anomaly_id")
    )
    return numbered_df.withColumn("detected_at", current_timestamp()).select(
        *ANOMALY_LOG.names
    )


def count_anomalies_per_engine(log: DataFrame) -> DataFrame:
    """Count logged events per engine, including duplicates."""
    return log.groupBy("engine_id").agg(count("*").alias("anomaly_count"))


def compute_alert_lead_times(fact: DataFrame) -> DataFrame:
    """Compute the lead time in cycles from first alert to failure, per failed engine and alert rule.

    ``in_time`` is true when the lead time is at least the critical RUL threshold.
    """
    health = col("health_index")
    rules = {
        "at_risk": health > bands.AT_RISK_HEALTH,
        "alert_line": health > bands.ALERT_LINE_HEALTH,
        "critical_level": health >= bands.CRITICAL_HEALTH,
        "rapid_degradation": col("health_rise") > WARNING_RISE,
    }
    first_alerts = add_health_rise(fact.select(*KEYS, "rul", "health_index")).groupBy(
        "engine_id"
    )
    first_alerts = first_alerts.agg(
        failure_cycle(),
        *(
            _first_cycle_where(condition).alias(rule)
            for rule, condition in rules.items()
        ),
    )
    return (
        first_alerts.filter("failure_cycle IS NOT NULL")
        .unpivot(["engine_id", "failure_cycle"], list(rules), "alert_rule", "fired")
        .selectExpr(
            "engine_id",
            "alert_rule",
            "failure_cycle",
            "if(fired <= failure_cycle, fired, NULL) AS first_cycle",
        )
        .withColumn("lead_cycles", expr("failure_cycle - first_cycle"))
        .withColumn("in_time", expr(f"(lead_cycles >= {bands.CRITICAL_RUL}) IS TRUE"))
    )


def failure_cycle() -> Column:
    """Return an aggregate expression for an engine's first cycle with zero RUL, or null if it is still in service."""
    return _first_cycle_where(col("rul") == 0).alias("failure_cycle")


def _first_cycle_where(condition: Column) -> Column:
    return F.min(when(condition, col("cycle")))


def build_alert_episodes(fact: DataFrame) -> DataFrame:
    """Group each engine's consecutive readings with the same alert level into numbered episodes (gaps and islands)."""
    alert_level = expr(bands.alert_level("health_index")).alias("alert_level")
    is_episode_start = expr("int(alert_level IS DISTINCT FROM previous_level)")
    episode_series = (
        build_engine_series(fact.select(*KEYS, "health_index", alert_level))
        .look_back(1, lambda w: {"previous_level": lag("alert_level").over(w)})
        .sums(running={"episode_no": is_episode_start})
    )
    return episode_series.rows.groupBy("engine_id", "episode_no", "alert_level").agg(
        F.min("cycle").alias("first_cycle"),
        F.max("cycle").alias("last_cycle"),
        count("*").alias("readings"),
        F.max("health_index").alias("peak_health"),
    )
