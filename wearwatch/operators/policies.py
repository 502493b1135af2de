"""Backtest maintenance policies on engines that have failed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lead, row_number

from wearwatch.functions.bands import CRITICAL_RUL
from wearwatch.operators.anomalies import failure_cycle


def compare_policies(
    fact: DataFrame, num_settings: int = 100, interval_step: int = 5
) -> DataFrame:
    """Compare maintenance policies by failures caught in time and useful life left unused.

    The k-th ``predictive`` policy triggers maintenance once the health index exceeds k / ``num_settings``, and the k-th
    ``preventive`` policy at cycle k * ``interval_step``. A trigger is ``in_time`` if its lead time is at least
    ``CRITICAL_RUL`` cycles and ``late`` if it is shorter but non-negative. Otherwise the failure is ``missed``.

    A single scan aggregates the readings to each engine's first cycle per number of thresholds exceeded.
    """
    nearest_k = f"rint(least(greatest(health_index, 0), 1) * {num_settings})"
    num_exceeded = expr(
        f"int(greatest(if(health_index > {nearest_k} / {num_settings}, {nearest_k}, {nearest_k} - 1), 0))"
    )
    levels = fact.groupBy("engine_id", num_exceeded.alias("exceeded")).agg(
        F.min("cycle").alias("cycle"), failure_cycle()
    )
    severity_window = Window.partitionBy("engine_id").orderBy(desc("exceeded"))
    unbounded_window = severity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    failed_engines = levels.select(
        "exceeded",
        lead("exceeded", default=0).over(severity_window).alias("next_lower"),
        F.min("cycle").over(severity_window).alias("call"),
        F.min("failure_cycle").over(unbounded_window).alias("failure"),
        (row_number().over(severity_window) == 1).alias("once"),
    ).filter("failure IS NOT NULL")

    def build_lead_times_sql(
        policy: str, k_bounds: str, trigger_cycle: str, condition: str
    ) -> str:
        lead_struct = f"named_struct('policy', '{policy}', 'k', k, 'lead', failure - {trigger_cycle})"
        return f"if({condition}, transform(sequence({k_bounds}), k -> {lead_struct}), array())"

    predictive = build_lead_times_sql(
        "predictive", "next_lower + 1, exceeded", "call", condition="exceeded > 0"
    )
    preventive = build_lead_times_sql(
        "preventive", f"1, {num_settings}", f"k * {interval_step}", condition="once"
    )
    metrics = (
        failed_engines.selectExpr(f"inline(concat({predictive}, {preventive}))")
        .groupBy("policy", "k")
        .agg(
            expr("count(*) AS called"),
            expr(f"count_if(lead >= {CRITICAL_RUL}) AS in_time"),
            expr(f"count_if(lead >= 0 AND lead < {CRITICAL_RUL}) AS late"),
            expr("avg(if(lead >= 0, lead, NULL)) AS avg_unused_cycles"),
        )
    )
    policies = fact.sparkSession.range(1, num_settings + 1).selectExpr(
        "id AS k",
        f"stack(2, 'predictive', id / {num_settings}, 'preventive', id * {interval_step}D) AS (policy, setting)",
    )
    results = policies.join(metrics, ["policy", "k"], "left").fillna(
        0, ["called", "in_time", "late"]
    )
    # A preventive policy schedules every failed engine, so max(called) is the total number of failures.
    missed_sql = "max(called) OVER (PARTITION BY k) - in_time - late AS missed"
    return results.selectExpr(
        "policy", "setting", "in_time", "late", missed_sql, "avg_unused_cycles"
    )
