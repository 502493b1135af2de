"""Tests for file readers and table writers: round trips, missing input and interrupted writes."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import SimulatedInterrupt, get_executed_plan, table, collect_tuples
from wearwatch.operators.parsing import match_labels_to_engines
from wearwatch.plans import staging
from wearwatch.runtime import files
from wearwatch.schema import RAW_FIELDS
from wearwatch.sources.inputs import stream_table
from wearwatch.sources.raw_files import (
    read_label_files,
    read_raw_files,
    read_staged_csv,
)
from wearwatch.sources.table import StateTable

TOTALS_SCHEMA = StructType().add("key", "long").add("total", "long")


def write_files(folder, **contents):
    for name, text in contents.items():
        (folder / f"{name}.txt").write_bytes(text.encode())
    return str(folder)


def test_line_order_is_preserved_across_input_partitions(large_spark, tmp_path):
    large_spark.conf.set("spark.sql.files.maxPartitionBytes", 300)
    numbers = [str(number) for number in range(1500)]
    raw_dir = write_files(
        tmp_path,
        test_a="\n".join(numbers[:900]),
        train_a="\n".join(numbers[900:]) + "\n",
    )

    lines = read_raw_files(large_spark, raw_dir)

    expected = [
        (line_id, "a", "test" if line_id <= 900 else "train", text)
        for line_id, text in enumerate(numbers, 1)
    ]
    assert sorted(collect_tuples(lines)) == expected


def test_staging_preserves_text_counts_every_line_and_overwrites_previous_runs(
    tmp_path, folder
):
    # The corrupt fields are synthetic test data.
    corrupt_fields = [
        '"',
        'a,"b"',
        "\\",
        '\\"',
        "#",
        "\x00",
        "\ufeff7",
        "1\u00a02",
        "null",
        '""',
    ]
    train_text = (
        f"1\t2  3.5 \r\n\n \t\n{' '.join(corrupt_fields)}\n{'9 ' * 27}\n001.0 3\n"
    )
    raw_dir = write_files(tmp_path, train_x=train_text, test_x="4 1")

    staging.stage_files(raw_dir, folder)
    staged_df = staging.stage_files(raw_dir, folder).orderBy("line_id").drop("line_id")

    expected = [
        ["test", "4", "1"],
        ["train", "1", "2", "3.5"],
        ["train", *corrupt_fields],
        ["train", "001.0", "3"],
    ]
    assert [list(row) for row in staged_df.collect()] == [
        row + [None] * (27 - len(row)) for row in expected
    ]
    assert collect_tuples(folder.dataset("overlong_lines").read(), "field_count") == [
        (27,)
    ]
    report = sorted(collect_tuples(folder.dataset("staging_report").read()))
    assert report == [("test", 1, 0, 0, 26, 1), ("train", 3, 1, 2, 26, 1)]


def test_staged_csv_is_validated_by_header_and_rejects_are_counted(
    spark, tmp_path, folder
):
    header = ",".join(["CYCLE", "engine_id", *RAW_FIELDS[2:]])
    (tmp_path / "staged.csv").write_text(f"{header}\n3.9,7,1e2,1d,-inf\n0,7\n,\n2,x\n")

    valid_df = staging.validate_staged(
        read_staged_csv(spark, str(tmp_path / "staged.csv"), "train"), folder
    )

    assert [row[:7] for row in valid_df.collect()] == [
        (1, "train", 7, 3, 100.0, None, float("-inf"))
    ]
    report = sorted(collect_tuples(folder.dataset("validation_report").read()))
    assert report == [("train", "bad_cycle", 2), ("train", "no_engine", 1)]
    assert ("x", "no_engine") in collect_tuples(
        folder.dataset("invalid_rows").read(), "engine_id", "reason"
    )


def test_missing_input_or_columns_raise(spark, tmp_path):
    raw_dir = write_files(tmp_path, train_x="engine_id,cycle\n1,1")

    with pytest.raises(FileNotFoundError, match="test_"):
        read_raw_files(spark, raw_dir)
    with pytest.raises(FileNotFoundError):
        read_staged_csv(spark, f"{raw_dir}/absent.csv", "train")
    with pytest.raises(ValueError, match="op_setting_1"):
        read_staged_csv(spark, f"{raw_dir}/train_x.txt", "train")
    with pytest.raises(FileNotFoundError):
        stream_table(spark, raw_dir, "fact_readings")


def test_label_files_are_optional_and_matched_to_engines_in_order(spark, tmp_path):
    raw_dir = write_files(tmp_path, test_a="10 1\n9 1\n10 2\n", test_b="1 1\n")
    lines = read_raw_files(spark, raw_dir, ["test"])
    assert (
        match_labels_to_engines(read_label_files(spark, raw_dir), lines).collect() == []
    )

    write_files(tmp_path, RUL_a=" 112 \r\n\r\nsoon\r\n89.0")

    labels = match_labels_to_engines(read_label_files(spark, raw_dir), lines)
    assert sorted(collect_tuples(labels)) == [
        ("a", 1, 9, 112),
        ("a", 2, 10, None),
        ("a", 3, None, 89),
    ]


def test_table_writes_are_atomic_and_idempotent(spark, folder):
    numbers = folder.table("numbers")
    numbers.replace(spark.range(3), "first")
    snapshot_df = numbers.read()

    with pytest.raises(PySparkException):
        numbers.replace(
            spark.range(50).selectExpr("if(id < 49, id, raise_error('stop')) AS id"),
            "second",
        )
    assert folder.table("numbers").read().count() == 3 and not numbers.holds("second")

    numbers.replace(spark.range(10, 12), "second")
    numbers.append(spark.range(20, 21), "third")
    numbers.append(spark.range(30, 31), "third")
    numbers.replace(spark.range(3), "first")

    assert sorted(collect_tuples(numbers.read())) == [(10,), (11,), (20,)]
    assert [part.write_id for part in numbers.superseded()] == [
        "first"
    ] and snapshot_df.count() == 3
    with pytest.raises(ValueError, match="write id"):
        numbers.append(spark.range(1), "../elsewhere")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def test_state_table_compacts_without_losing_or_duplicating_updates(spark, folder):
    totals = StateTable(spark, folder.path, TOTALS_SCHEMA, add_up, max_parts=3)
    for batch_id in [0, 1, 2, 2, 3, 4, 4, 5]:
        totals.append(
            spark.range(batch_id % 2 + 1).selectExpr(
                "nullif(id, 0) AS key", "1 AS total"
            ),
            f"b{batch_id}",
        )
        assert totals.parts()[-1].write_id == f"b{batch_id}"

    assert (
        dict(collect_tuples(totals.read())) == {None: 6, 1: 3}
        and len(totals.parts()) <= 3
    )
    assert collect_tuples(totals.touched_by("b4", ["key"])) == [(None, 6)]


def test_compaction_bounds_directory_count_without_rewriting_large_part(spark, folder):
    totals = StateTable(spark, folder.path, TOTALS_SCHEMA, add_up, max_parts=6)
    totals.replace(
        spark.range(0, 200_000, numPartitions=1).selectExpr("id AS key", "0 AS total"),
        "large",
    )
    for batch_id in range(100):
        totals.append(
            spark.range(0, 1, numPartitions=1).selectExpr(
                f"{batch_id % 7} AS key", "1 AS total"
            )
        )
        assert len(list(Path(folder.path).iterdir())) <= 2 * totals.max_parts

    assert (
        totals.parts()[0].write_id == "large"
        and totals.read().agg(F.sum("total")).first()[0] == 100
    )
    matched_df = totals.matching(spark.range(5, 7).toDF("key"), ["key"])
    assert sorted(collect_tuples(matched_df)) == [
        (5, 14),
        (6, 14),
    ] and "PushedFilters: [In(key, [5,6])" in get_executed_plan(matched_df)


def test_parts_from_previous_runs_are_archived_not_deleted(spark, folder):
    for run in range(4):
        folder.table("numbers").replace(spark.range(run + 1))

    table_dir = Path(folder.path, "numbers")
    assert (
        len(list(table_dir.glob("0*"))) == 2
        and len(list(table_dir.glob("_versions/0*/_SUCCESS"))) == 2
    )
    assert folder.table("numbers").read().count() == 4


@pytest.mark.parametrize("finished_moves", [0, 1, 2])
def test_interrupted_dataset_swap_completes_on_retry(spark, folder, finished_moves):
    numbers = folder.dataset("numbers")
    original_move = files.move
    numbers.replace(spark.range(2))

    def move_or_interrupt(*args):
        if mock_move.call_count > finished_moves:
            raise SimulatedInterrupt
        original_move(*args)

    with pytest.raises(SimulatedInterrupt), mock.patch.object(
        files, "move", side_effect=move_or_interrupt
    ) as mock_move:
        numbers.replace(spark.range(5), "second")
    numbers.replace(spark.range(5), "second")

    assert spark.read.parquet(numbers.path).count() == 5


def test_dataset_does_not_overwrite_unmanaged_directory(spark, folder):
    spark.range(3).write.parquet(f"{folder.path}/theirs")

    with pytest.raises(FileExistsError):
        folder.publish("theirs", spark.range(1))
    assert spark.read.parquet(f"{folder.path}/theirs").count() == 3
