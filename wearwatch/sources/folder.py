"""A job's storage directory: its tables, output datasets and in-progress run marker."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearwatch.runtime import files
from wearwatch.runtime.concurrency import run_concurrently
from wearwatch.runtime.scratch import new_temp_path, scratch_scope
from wearwatch.runtime.sizing import estimate_input_bytes
from wearwatch.sources.dataset import PARQUET, Dataset, FileFormat, resolve_write_id
from wearwatch.sources.table import MergeOnReadTable, StateTable, Table


@dataclass(frozen=True)
class Folder:
    """A path on a file system accessible to all executors."""

    spark: SparkSession
    path: str

    @classmethod
    def of(cls, spark: SparkSession, path: str | None = None) -> Folder:
        """Return the folder at ``path``, defaulting to a new temporary path in the cluster's shared directory."""
        return cls(spark, str(path or new_temp_path(spark, "output")))

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Open the named table, which need not exist yet."""
        return Table(self.spark, (self / name).path, schema)

    def merged_table(
        self, name: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]
    ) -> MergeOnReadTable:
        """Open the named merge-on-read table, which need not exist yet."""
        return MergeOnReadTable(self.spark, (self / name).path, schema, merge)

    def state_table(
        self, name: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]
    ) -> StateTable:
        """Open the named state table for key lookups. It need not exist yet."""
        return StateTable(self.spark, (self / name).path, schema, merge)

    def dataset(
        self,
        name: str,
        schema: StructType | None = None,
        file_format: FileFormat = PARQUET,
    ) -> Dataset:
        """Open the named output dataset, which need not exist yet."""
        return Dataset(self.spark, (self / name).path, schema, file_format)

    def publish(
        self, name: str, df: DataFrame, write_id: str | None = None
    ) -> DataFrame:
        """Overwrite the named Parquet dataset and read it back."""
        dataset = self.dataset(name)
        dataset.replace(df, write_id)
        return dataset.read()

    def publish_all(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        write_id: str | None = None,
    ) -> dict[str, DataFrame]:
        """Build and publish datasets concurrently, reusing any already written with ``write_id``."""

        def build_and_publish(name: str) -> DataFrame:
            if self.dataset(name).holds(write_id):
                return self.dataset(name).read()
            with scratch_scope():
                return self.publish(name, builders[name](), write_id)

        published_dfs = run_concurrently(
            self.spark, [partial(build_and_publish, name) for name in builders]
        )
        return dict(zip(builders, published_dfs, strict=True))

    @contextmanager
    def run_of(
        self, job_name: str, run_id: str | None, *inputs: object
    ) -> Iterator[str]:
        """Yield the write ID for a run, marking the run as open until the block exits successfully.

        Without a ``run_id``, resume the job's open run if it has the same ``inputs``, or else start a new one.
        DataFrames are compared by their input files (or semantic hash if there are none) and estimated size;
        other inputs are compared by ``repr``.
        """
        runs_dir = (self / "_runs" / job_name).path
        open_prefix = f"open-{hashlib.sha256(repr(list(map(_fingerprint_input, inputs))).encode()).hexdigest()[:16]}-"
        prev_marker = next(
            map(files.name_of, files.glob(self.spark, f"{runs_dir}/*")), ""
        )
        run_id = resolve_write_id(
            run_id
            or (
                prev_marker.removeprefix(open_prefix)
                if prev_marker.startswith(open_prefix)
                else None
            )
        )
        marker_path = f"{runs_dir}/{open_prefix}{run_id}"
        if not prev_marker:
            files.write_text(self.spark, marker_path, "")
        elif prev_marker != files.name_of(marker_path):
            files.move(self.spark, f"{runs_dir}/{prev_marker}", marker_path)
        yield run_id
        files.move(self.spark, marker_path, f"{runs_dir}/finished-{run_id}")


def _fingerprint_input(given: object) -> object:
    if not isinstance(given, DataFrame):
        return given
    return sorted(given.inputFiles()) or given.semanticHash(), estimate_input_bytes(
        given
    )
