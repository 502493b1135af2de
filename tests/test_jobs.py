"""Tests for jobs that modify the store: outputs, rerun behaviour and recovery after an interruption."""

import re
from unittest import mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    ROUNDED_MEANS,
    SimulatedInterrupt,
    assert_same_rows,
    load,
    get_executed_plan,
    run_duckdb,
    stop_before_writing,
    table,
    collect_tuples,
)
from wearwatch import cli
from wearwatch.functions.bands import STAGES
from wearwatch.operators import views
from wearwatch.operators.star import StarModel
from wearwatch.plans import dashboard, sql_layer, store_updates
from wearwatch.plans.end_to_end import run_all_stages
from wearwatch.queries import store as store_queries
from wearwatch.queries.dashboard import publish_manager_dashboards
from wearwatch.queries.index import cross_check_sql
from wearwatch.schema import (
    ANOMALY_LOG,
    ENGINE_SUMMARY,
    FACT_READINGS,
    FACT_UPDATES,
    FACT_VALUES,
    INPUT_TABLES,
    KEYS,
)
from wearwatch.sources.inputs import read_table
from wearwatch.sources.store import Store

SQL = cross_check_sql()

# Datasets that are not affected by the health stage filter.
UNSELECTED = (
    "engine_sensor_panel",
    "sensor_trend_lines",
    "fleet_overview_cards",
    "fleet_risk_measures",
    "degradation_rate_10cy",
)


@pytest.fixture
def store(spark, odd_dir, folder):
    new_store = Store(folder)
    store_updates.initialize_tables(
        new_store, {name: read_table(spark, odd_dir, name) for name in new_store.tables}
    )
    return new_store


@pytest.fixture
def updates(spark, odd_dir):
    return read_table(spark, odd_dir, "fact_updates")


def test_restarted_load_inserts_each_row_once_and_rerun_inserts_nothing(
    store, updates, folder
):
    existing = store.fact.read()
    export = updates.drop("sensor_09")
    with pytest.raises(SimulatedInterrupt), stop_before_writing("fact_readings"):
        store_updates.load_export(store, export, "monday")

    outcomes = store_updates.load_export(Store(folder), export, "monday")
    store_updates.load_export(store, export, "monday")

    inserted = outcomes.filter("outcome = 'inserted'").withColumn(
        "sensor_09", lit(None)
    )
    assert (
        set(collect_tuples(store.fact.read().exceptAll(existing)))
        == set(collect_tuples(inserted, *FACT_READINGS.names))
        != set()
    )
    assert store.quarantine.read().count() == outcomes.count() - inserted.count()
    assert (
        store_updates.load_export(store, export)
        .filter("outcome = 'inserted'")
        .isEmpty()
    )
    assert store.fact.read().count() == existing.count() + inserted.count()


def test_merge_and_refresh_are_idempotent(store, updates):
    def merge_and_refresh():
        store_updates.refresh_engines(store, store.fact.read(), updates)
        store_updates.merge_updates(store, updates)
        return store.fact.read().toArrow(), store.summary.read().toArrow()

    first_run_tables = merge_and_refresh()
    assert (
        store.quarantine.read().count()
        == updates.count() - updates.dropna(subset=KEYS).count()
    )

    for first, second in zip(first_run_tables, merge_and_refresh()):
        assert_same_rows(first, second)


def test_load_summary_rejects_duplicate_engine_ids(spark, store):
    parts_before = store.summary.parts()
    with pytest.raises(ValueError, match="engine_id=4"):
        store_updates.load_summary(
            store, table(spark, ENGINE_SUMMARY, "engine_id", [(4,), (4,)])
        )
    assert store.summary.parts() == parts_before


def test_appends_anomalies_from_both_rules_with_sequential_ids(large_spark, odd_dir):
    both_rules_sql = f"FROM ({SQL['anomaly_rapid_degradation']}) UNION ALL FROM ({SQL['anomaly_critical_rul']})"

    appended = store_queries.append_anomaly_log(large_spark, odd_dir)

    assert_same_rows(
        appended.drop("anomaly_id", "detected_at").toArrow(),
        run_duckdb(both_rules_sql, odd_dir),
    )
    ids, types, timestamps = zip(
        *sorted(collect_tuples(appended, "anomaly_id", "anomaly_type", "detected_at"))
    )
    first_id = load(odd_dir, "anomaly_log").anomaly_id.max() + 1
    assert list(ids) == list(range(first_id, first_id + len(ids)))
    assert list(types) == sorted(types, reverse=True) and len(set(types)) == 2
    assert len(set(timestamps)) == 1 and None not in timestamps


def test_new_run_logs_rapid_degradation_again_unless_skip_logged_is_set(store):
    fact = store.fact.read()
    existing_log = store.log.read()
    first = store_updates.log_anomalies(store, fact, "monday")
    assert set(
        collect_tuples(store_updates.log_anomalies(store, fact, "monday"))
    ) == set(collect_tuples(first))

    second = store_updates.log_anomalies(store, fact, "tuesday")

    assert set(collect_tuples(second, *KEYS)) == set(
        collect_tuples(first.filter("anomaly_type = 'RAPID_DEGRADATION'"), *KEYS)
    )
    assert store_updates.log_anomalies(store, fact, skip_logged=True).isEmpty()
    assert set(collect_tuples(store.log.read())) == set(
        collect_tuples(existing_log.union(first).union(second))
    )


@pytest.mark.parametrize("run_id", ["monday", None])
def test_restarted_sql_layer_logs_anomalies_once(store, folder, odd_dir, run_id):
    with pytest.raises(SimulatedInterrupt), stop_before_writing("reports/sensor_stats"):
        sql_layer.run_sql_layer(store, run_id)

    counts = sql_layer.run_sql_layer(Store(folder), run_id)

    assert_same_rows(counts.toArrow(), run_duckdb(SQL["run_sql_layer"], odd_dir))


def test_interrupted_load_resumes_on_retry(spark, odd_dir, folder):
    with pytest.raises(SimulatedInterrupt), stop_before_writing("quarantine"):
        store_queries.load_fact_table(spark, odd_dir, folder.path)
    with pytest.raises(SimulatedInterrupt), stop_before_writing("fact_readings"):
        store_queries.load_fact_table(spark, odd_dir, folder.path)

    with stop_before_writing("load_outcomes", "quarantine"):
        outcomes = store_queries.load_fact_table(spark, odd_dir, folder.path)

    assert_same_rows(outcomes.toArrow(), run_duckdb(SQL["load_fact_table"], odd_dir))
    assert (
        Store(folder).quarantine.read().count()
        == outcomes.filter("outcome != 'inserted'").count()
    )


def test_resumes_only_unfinished_runs_with_same_inputs(folder, updates):
    def start_and_interrupt(*inputs):
        with pytest.raises(SimulatedInterrupt), folder.run_of(
            "job", None, *inputs
        ) as run:
            raise SimulatedInterrupt
        return run

    first_run = start_and_interrupt(updates, "a")
    assert (
        start_and_interrupt(updates, "a")
        == first_run
        != start_and_interrupt(updates, "b")
    )
    with folder.run_of("job", None, updates, "b") as completed_run:
        pass
    assert start_and_interrupt(updates, "b") != completed_run


def test_apply_export_resumes_after_each_interruption_and_new_run_logs_again(
    spark, store, updates, odd_dir
):
    def apply_export():
        return store_queries.apply_export_to_store(
            spark, odd_dir, store.folder.path
        ).toArrow()

    for name in ("fact_readings", "anomaly_log"):
        with pytest.raises(SimulatedInterrupt), stop_before_writing(
            name, "engine_summary"
        ):
            store_updates.apply_export(store, updates)
    with pytest.raises(SimulatedInterrupt), stop_before_writing("engine_summary"):
        store_updates.apply_export(store, updates)

    queue = apply_export()

    assert_same_rows(queue, run_duckdb(SQL["apply_export_to_store"], odd_dir))
    assert (
        store.quarantine.read().count()
        == updates.count() - updates.dropna(subset=KEYS).count()
    )
    assert sum(apply_export()["anomaly_count"].to_pylist()) > sum(
        queue["anomaly_count"].to_pylist()
    )


def test_small_merge_rewrites_only_affected_engine_file(spark, store):
    files_before = set(store.fact.read().select("_metadata.file_name").collect())
    existing_row = store.fact.read().first()
    update_rows = [
        (1, existing_row.engine_id, existing_row.cycle, 0.125),
        (2, 777, 1, 0.25),
    ]
    updates = table(
        spark, FACT_UPDATES, "update_id engine_id cycle health_index", update_rows
    )

    for actions in (["updated", "inserted"], ["updated", "updated"]):
        merged = store_updates.merge_updates(store, updates).filter(
            "merge_action != 'kept'"
        )
        assert sorted(collect_tuples(merged, "health_index", "merge_action")) == list(
            zip([0.125, 0.25], actions)
        )

    assert (
        len(
            files_before
            - set(store.fact.read().select("_metadata.file_name").collect())
        )
        == 1
        < len(files_before)
    )
    assert_same_rows(
        spark.newSession().table(store.fact.name).toArrow(), store.fact.read().toArrow()
    )


def test_compaction_after_repeated_merges_does_not_restore_stale_rows(spark, store):
    store.fact.max_parts, row_count, existing_row = (
        3,
        store.fact.read().count(),
        store.fact.read().first(),
    )
    for version in range(5):
        update_rows = [
            (version, existing_row.engine_id, existing_row.cycle, -1.0 - version)
        ]
        store_updates.merge_updates(
            store,
            table(spark, FACT_UPDATES, "update_id engine_id cycle rul", update_rows),
        )

    assert len(store.fact.parts()) <= 3 and store.fact.read().count() == row_count
    assert collect_tuples(
        store.fact.read().filter(f"reading_id = {existing_row.reading_id}"), "rul"
    ) == [(-5.0,)]


def test_table_replace_is_atomic_for_sql_readers(spark, store):
    reader_session = spark.newSession()
    run_sql = spark.sql
    observed_counts = []

    def record_count_and_run_sql(statement):
        observed_counts.append(reader_session.table(store.summary.name).count())
        return run_sql(statement)

    engine_count = store.summary.read().count()
    with mock.patch.object(spark, "sql", record_count_and_run_sql):
        store.summary.replace(table(spark, ENGINE_SUMMARY, "engine_id", [(555,)]))

    assert [*observed_counts, reader_session.table(store.summary.name).count()] == [
        engine_count,
        1,
    ]


def test_all_published_views_are_readable_from_another_session(spark, store, odd_dir):
    sql_layer.publish_views(store)
    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase(store.database)

    for name, alias in sql_layer.VIEW_ALIASES.items():
        assert_same_rows(
            reader_session.table(alias).toArrow(),
            run_duckdb(SQL[name], odd_dir),
            ROUNDED_MEANS,
        )


def test_views_published_on_empty_store_partition_windows_for_skewed_engine_and_ties(
    spark, folder
):
    store = Store(folder)
    sql_layer.publish_views(store)
    cycle_expr = "if(id < 40000, id, (id - 39990) * 20000) AS cycle"
    store.fact.append(
        spark.range(40_030).selectExpr(
            "1 AS engine_id", cycle_expr, "id % 97 / 128 AS health_index"
        )
    )
    health_expr = "if(id % 3 = 0, NULL, id % 7 / 4) AS final_health"
    store.summary.replace(
        spark.range(0, 300_000, 50).selectExpr("id AS engine_id", health_expr)
    )

    rates = spark.table("degradation_rate")
    queue = spark.table("maintenance_queue")

    assert re.search(r"Window \[lag.*\[engine_id#\w+, block#", get_executed_plan(rates))
    assert re.search(r"Window \[row_number.*\[ahead#", get_executed_plan(queue))
    assert_same_rows(
        rates.toArrow(), views.degradation_rate(store.fact.read()).toArrow()
    )
    assert collect_tuples(queue) == collect_tuples(
        views.maintenance_queue(store.summary.read(), store.log.read())
    )


def test_views_reflect_later_appends_and_replacements(spark, store):
    sql_layer.publish_views(store)
    row_count = spark.table("health_trajectory").count()

    store.fact.append(
        table(spark, FACT_READINGS, "engine_id cycle health_index", [(555, 1, 0.6)])
    )
    store.summary.replace(
        table(spark, ENGINE_SUMMARY, "engine_id final_health", [(555, 0.9)])
    )
    store.log.append(table(spark, ANOMALY_LOG, "anomaly_id engine_id", [(9000, 555)]))

    assert spark.table("vw_engine_health_trajectory").count() == row_count + 1
    assert spark.table(store.fact.name).count() == row_count + 1
    queue = spark.sql(
        "SELECT engine_id, anomaly_count, maintenance_window FROM maintenance_queue"
    )
    assert collect_tuples(queue) == [(555, 1, "Immediate")]
    assert store.summary.written_by(store.summary.superseded()[0].write_id).count() > 1


def test_interrupted_refresh_leaves_datasets_intact_and_resumes(store, folder, odd_dir):
    model = StarModel.of(store.fact.read(), store.summary.read())
    output = folder / "pages"
    urgency = output.dataset("maintenance_scheduling/maintenance_urgency")
    urgency.replace(store.spark.range(2))
    with pytest.raises(SimulatedInterrupt), stop_before_writing("maintenance_urgency"):
        dashboard.refresh_pages(model, store.log.read(), output, "monday")
    assert collect_tuples(urgency.read().orderBy("id")) == [(0,), (1,)]

    with stop_before_writing("nothing") as written_paths:
        counts = dashboard.refresh_pages(model, store.log.read(), output, "monday")

    assert written_paths == [urgency.path]
    assert_same_rows(
        counts.toArrow(), run_duckdb(SQL["refresh_dashboard_pages"], odd_dir)
    )


def test_manager_dashboards_are_filtered_by_engine_scope_and_health_stage(
    spark, odd_dir, tmp_path, folder
):
    summary = load(odd_dir, "engine_summary")
    engine_ids = summary.engine_id[summary.primary_regime == "hi_hi"].tolist()
    in_scope = pc.field("engine_id").isin(engine_ids)
    is_worn = pc.field("health_stage").isin(STAGES[:3])
    for name in INPUT_TABLES:
        is_scoped = name in ("fact_readings", "engine_summary", "anomaly_log")
        rows = pq.read_table(
            f"{odd_dir}/{name}.parquet", filters=in_scope if is_scoped else None
        )
        for subdir, filtered in {
            "scope": rows,
            "worn": rows.filter(is_worn) if name == "fact_readings" else rows,
        }.items():
            (tmp_path / subdir).mkdir(exist_ok=True)
            pq.write_table(filtered, tmp_path / subdir / f"{name}.parquet")

    report = publish_manager_dashboards(
        spark, odd_dir, folder.path, scopes=["hi_hi", "no one's"]
    ).collect()

    assert len(report) == 38 and {
        row.engine_count for row in report if row.scope != "hi_hi"
    } == {0, None}
    for row in (row for row in report if row.scope == "hi_hi"):
        expected = run_duckdb(
            SQL[row.dataset],
            tmp_path / ("scope" if row.dataset in UNSELECTED else "worn"),
        )
        assert_same_rows(
            spark.read.parquet(
                f"{folder.path}/hi_hi/{row.page}/{row.dataset}"
            ).toArrow(),
            expected,
        )
        abs_sums = [
            pc.sum(pc.abs(column)).as_py() or 0
            for column in expected.columns
            if column.type == "double"
        ]
        engine_count = (
            pc.count_distinct(expected["engine_id"]).as_py()
            if "engine_id" in expected.column_names
            else None
        )
        assert row[3:] == (
            expected.num_rows,
            engine_count,
            pytest.approx(sum(abs_sums)),
        )


def test_run_interrupted_at_every_stage_writes_each_table_once(spark, odd_dir, folder):
    lines = read_table(spark, odd_dir, "raw_lines")
    prior_paths = []
    for name in (
        "train_readings",
        "marts/fact",
        "store/fact_readings",
        "store/anomaly_log",
    ):
        with pytest.raises(SimulatedInterrupt), stop_before_writing(
            name
        ) as written_paths:
            run_all_stages(lines, folder, None if prior_paths else "monday")
        prior_paths += written_paths

    with stop_before_writing("nothing") as written_paths:
        run_all_stages(lines, folder)
        queue = run_all_stages("a folder that is no longer needed", folder, "monday")

    assert (
        len(set(prior_paths + written_paths)) == len(prior_paths + written_paths) == 21
    )
    assert_same_rows(
        queue.toArrow(), run_duckdb(SQL["raw_files_to_maintenance_queue"], odd_dir)
    )
    store = Store(folder / "store")
    master = folder.dataset("master").read()
    duplicates = store.quarantine.read()
    assert set(collect_tuples(duplicates, "outcome")) == {("repeated_key",)}
    assert store.fact.read().count() + duplicates.count() == master.count()
    common_columns = [*KEYS, *(name for name in FACT_VALUES if name in master.columns)]
    assert (
        store.fact.read()
        .select(*common_columns)
        .exceptAll(master.select(*common_columns))
        .isEmpty()
    )


def test_cli_runs_end_to_end_from_raw_files_to_sql(spark, odd_dir, tmp_path, capsys):
    for split, lines in (
        load(odd_dir, "raw_lines").sort_values("line_id").groupby("split").line_text
    ):
        (tmp_path / f"{split}_001.txt").write_bytes("\n".join(lines.dropna()).encode())
    output = tmp_path / "output"
    expected = run_duckdb(SQL["raw_files_to_maintenance_queue"], odd_dir)

    cli.main(["run", str(tmp_path), str(output)])
    cli.main(
        [
            "sql",
            f"{output}/store",
            "SELECT 'logged ' || sum(anomaly_count) FROM vw_maintenance_queue",
        ]
    )
    cli.main(
        [
            "query",
            "maintenance_urgency",
            f"{output}/store",
            "--output",
            f"{output}/urgency",
        ]
    )
    cli.main(["list"])

    stdout = capsys.readouterr().out
    assert f"logged {sum(expected['anomaly_count'].to_pylist())}" in stdout
    assert "engine_count" in stdout and "stream_cycle_gaps: " in stdout


def test_cli_runs_recurring_store_jobs_with_shared_run_id(
    store, updates, odd_dir, folder, capsys
):
    store_updates.load_export(store, updates.filter("false"), "monday")
    with pytest.raises(SystemExit, match="no store"):
        cli.main(["audit", f"{folder.path}-mistyped"])

    cli.main(
        ["merge", folder.path, f"{odd_dir}/fact_updates.parquet", "--run-id", "monday"]
    )
    cli.main(["audit", folder.path, "--run-id", "monday"])
    cli.main(["dashboard", folder.path, f"{folder.path}/pages", "--run-id", "monday"])
    cli.main(
        [
            "dashboard",
            folder.path,
            f"{folder.path}/one",
            "--engines",
            "6",
            "--stages",
            "Critical",
        ]
    )
    cli.main(["explore", folder.path, f"{folder.path}/first_look"])

    merged, refreshed = (
        run_duckdb(SQL[name], odd_dir)
        for name in ("upsert_fact_readings", "refresh_engine_summary")
    )
    assert_same_rows(store.fact.read().toArrow(), merged.drop_columns("merge_action"))
    assert_same_rows(
        store.summary.read().toArrow(), refreshed.drop_columns("refreshed")
    )
    assert (
        folder.dataset("pages/engine_deep_dive/engine_health_trend").read().count()
        == merged.num_rows
    )
    for name in ("engine_health_trend", "engine_sensor_panel", "anomaly_timeline"):
        assert set(
            collect_tuples(
                folder.dataset(f"one/engine_deep_dive/{name}").read(), "engine_id"
            )
        ) == {(6,)}
    assert folder.dataset("first_look/lifespan_histogram").read().count() == 30
    assert "check_cycle_gaps" in capsys.readouterr().out


def test_cli_applies_export(store, odd_dir, folder, capsys):
    cli.main(["apply", folder.path, f"{odd_dir}/fact_updates.parquet"])

    assert (
        store.fact.read().count()
        == run_duckdb(SQL["upsert_fact_readings"], odd_dir).num_rows
    )
    assert "list_position" in capsys.readouterr().out


def test_cli_stages_files_validates_readings_and_joins_labels(folder, tmp_path, capsys):
    for name, text in {
        "train_a": "1 1 0.5\n1 0 0.5\n",
        "test_a": "4711 1\n",
        "RUL_a": "93\n",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)

    cli.main(["stage", str(tmp_path), folder.path])
    cli.main(["validate", f"{folder.path}/train", "train", f"{folder.path}/valid"])
    capsys.readouterr()
    cli.main(["labels", str(tmp_path)])

    assert collect_tuples(
        folder.dataset("valid/train/readings").read(), *KEYS, "op_setting_1"
    ) == [(1, 1, 0.5)]
    assert "|a|1|4711|93|" in capsys.readouterr().out.replace(" ", "")
