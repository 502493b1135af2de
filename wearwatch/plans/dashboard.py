"""Dashboard jobs: load the star schema from the marts and rebuild each page's datasets."""

from collections.abc import Callable, Iterable
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from wearwatch.functions.frames import create_local_df
from wearwatch.functions.skew import EngineLookup
from wearwatch.operators import profiling, views
from wearwatch.operators.checks import require_unique_keys
from wearwatch.operators.dashboard import deep_dive, maintenance, overview, sensors
from wearwatch.operators.star import NO_FILTERS, Selection, StarModel
from wearwatch.runtime.concurrency import run_concurrently
from wearwatch.runtime.scratch import materialize, scratch_scope
from wearwatch.sources.folder import Folder
from wearwatch.sources.marts import MART_SCHEMAS, Marts

_MANAGER_REPORT_SCHEMA = "scope string, page string, dataset string, row_count long, engine_count long, value_sum double"


def import_model(marts: Marts) -> StarModel:
    """Load the three marts. Raise on a null or duplicate ``engine_id`` in the summary, to prevent join fan-out."""
    fact, summary, trends = run_concurrently(
        marts.spark, [partial(marts.read, name) for name in MART_SCHEMAS]
    )
    require_unique_keys(summary, ["engine_id"], "The engine summary mart")
    return StarModel(fact, summary, trends)


def register_joined_views(model: StarModel) -> DataFrame:
    """Register the summary joins as temp views ``related_fact`` and ``related_trends``, and return the former."""
    related_fact = model.related(model.fact)
    related_fact.createOrReplaceTempView("related_fact")
    model.related(model.trends).createOrReplaceTempView("related_trends")
    return related_fact


def refresh_pages(
    model: StarModel,
    log: DataFrame,
    output: Folder,
    run_id: str | None = None,
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Overwrite every dataset at ``<page>/<dataset>`` and return the row count read back from each.

    Each dataset is replaced atomically, so an interrupted run never leaves one partially written.
    """
    with output.run_of(
        "refresh", run_id, model.fact, model.summary, log, selection
    ) as run, scratch_scope():
        if selection.summary:
            model, log = model.sliced(
                Selection(summary=selection.summary)
            ), model.of_chosen_engines(log, selection)
        published = output.publish_all(_define_datasets(model, log, selection), run)
    counts = run_concurrently(output.spark, [df.count for df in published.values()])
    rows = [
        (*path.split("/"), count) for path, count in zip(published, counts, strict=True)
    ]
    return create_local_df(
        output.spark, rows, "page string, dataset string, row_count long"
    )


def publish_for_managers(
    model: StarModel,
    log: DataFrame,
    output: Folder,
    scopes: Iterable[str] | None = None,
    selection: Selection = NO_FILTERS,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite every dataset at ``<scope>/<page>/<dataset>``. A scope covers the engines of one primary regime.

    Return the row count, distinct engine count and sum of absolute double values read back from each dataset.
    If no scopes are given, fleet-wide datasets are written to ``<page>/<dataset>`` and reported with a null scope.
    """
    scopes = list(dict.fromkeys(scopes or ()))
    if scopes:
        scope_by_path = _publish_scopes(model, log, output, scopes, selection, run_id)
    else:
        published = refresh_pages(model, log, output, run_id, selection).collect()
        scope_by_path = {f"{row.page}/{row.dataset}": None for row in published}

    def summarize_dataset(path: str) -> tuple:
        df = output.dataset(path).read()
        engine_count_expr = (
            "count(DISTINCT engine_id)" if "engine_id" in df.columns else "NULL"
        )
        sum_exprs = [
            f"coalesce(sum(abs({name})), 0)"
            for name, dtype in df.dtypes
            if dtype == "double"
        ]
        metrics = df.selectExpr(
            "count(*)", engine_count_expr, " + ".join(["0D", *sum_exprs])
        ).first()
        return scope_by_path[path], *path.split("/")[-2:], *metrics

    report_rows = run_concurrently(
        output.spark, [partial(summarize_dataset, path) for path in scope_by_path]
    )
    return create_local_df(output.spark, report_rows, _MANAGER_REPORT_SCHEMA)


def _publish_scopes(
    model: StarModel,
    log: DataFrame,
    output: Folder,
    scopes: list[str],
    selection: Selection,
    run_id: str | None,
) -> dict[str, str]:
    """Publish each scope's datasets and return a mapping from output path to scope.

    The fact table and log are partitioned by scope in a single pass, so each scope reads only its own partition.
    """
    if not all(scopes):
        raise ValueError("A scope must name a primary regime")
    with output.run_of(
        "publish", run_id, model.fact, model.summary, log, scopes, selection
    ) as run, scratch_scope():
        summary = model.chosen_engines(selection).filter(
            col("primary_regime").isin(scopes)
        )
        engines = summary.select(
            "engine_id",
            array_position(lit(scopes), col("primary_regime")).alias("scope"),
        )
        lookup = EngineLookup(engines)

        def partition_by_scope(df: DataFrame) -> DataFrame:
            return materialize(lookup.join(df), partition_by="scope")

        fact, log = run_concurrently(
            output.spark,
            [partial(partition_by_scope, model.fact), partial(partition_by_scope, log)],
        )
        builders, scope_by_path = {}, {}
        for scope_id, scope in enumerate(scopes, 1):
            scoped_fact, scoped_log = (
                df.filter(col("scope") == scope_id).drop("scope") for df in (fact, log)
            )
            scoped_model = StarModel.of(
                scoped_fact, summary.filter(col("primary_regime") == scope)
            )
            for name, builder in _define_datasets(
                scoped_model, scoped_log, selection
            ).items():
                path = f"{quote(scope, safe='').replace('.', '%2E')}/{name}"
                builders[path], scope_by_path[path] = builder, scope
        output.publish_all(builders, run)
    return scope_by_path


def _define_datasets(
    model: StarModel, log: DataFrame, selection: Selection
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each ``<page>/<dataset>``, applying the fact filters to the already selected engines.

    Fact filters never apply to the trends. A dataset that lists every value of a slicer ignores that slicer's filter.
    """

    def filter_fact(*ignored_columns: str) -> DataFrame:
        return model.fact.filter(selection.fact_condition(*ignored_columns))

    fact = filter_fact()
    summary = model.summary
    trends = model.trends
    overview_fact = filter_fact("health_stage", "op_regime")
    pages = {
        "fleet_overview": {
            "fleet_overview_cards": partial(overview.cards, overview_fact, summary),
            "fleet_risk_measures": partial(
                overview.risk_measures, overview_fact, summary
            ),
            "stage_and_regime_counts": partial(profiling.stage_and_regime_counts, fact),
            "fleet_health_over_life": partial(overview.health_over_life, fact),
            "engine_vs_fleet": partial(overview.engines_against_fleet, summary, fact),
        },
        "engine_deep_dive": {
            "engine_health_trend": partial(deep_dive.health_trend, fact),
            "engine_sensor_panel": partial(deep_dive.sensor_panel, trends),
            "engine_detail_cards": partial(deep_dive.detail_cards, fact),
            "degradation_rate_10cy": partial(
                deep_dive.degradation_by_stage_filter, filter_fact("health_stage")
            ),
            "anomaly_timeline": partial(deep_dive.anomaly_timeline, log),
            "sensor_rul_correlation": partial(profiling.sensor_rul_correlation, fact),
        },
        "sensor_analytics": {
            "sensor_vs_rul": partial(sensors.scatter_points, fact),
            "sensor_heatmap": partial(sensors.heatmap, fact),
            "sensor_boxplot": partial(sensors.boxplots, fact),
            "sensor_trend_lines": partial(sensors.trend_lines, trends),
        },
        "maintenance_scheduling": {
            "maintenance_queue": partial(views.maintenance_queue, summary, log),
            "maintenance_urgency": partial(maintenance.urgency, summary),
            "fleet_risk_trend": partial(maintenance.risk_trend, fact),
            "engines_nearing_failure": partial(
                maintenance.engines_nearing_failure, fact, summary
            ),
        },
    }
    return {
        f"{page}/{name}": builder
        for page in pages
        for name, builder in pages[page].items()
    }
