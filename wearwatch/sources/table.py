"""Parquet tables with atomic, idempotent writes, used for the store and for streaming state.

Each write creates a new subdirectory, a *commit* (or *part*), which is visible only once Spark has written its
``_SUCCESS`` marker. A commit appends rows, overwrites the table, rewrites some of its files (``patch``), or compacts
recent commits into one (``fold``). Compaction bounds the number of active commits. A superseded commit stays in place
for in-flight readers until the next overwrite or compaction. A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from wearwatch.functions import sql_text
from wearwatch.functions.frames import (
    conform_to_schema,
    null_safe_join,
    create_local_df,
)
from wearwatch.runtime import files
from wearwatch.runtime.sizing import is_small, materialize_if_large
from wearwatch.sources.dataset import VERSIONS_DIR, WRITE_ID_PATTERN, resolve_write_id

_COMMIT_NAME_PATTERN = re.compile(
    rf"(?P<number>\d+)-(?P<mode>append|replace|patch|fold\d+)-(?P<write_id>{WRITE_ID_PATTERN})-[0-9a-f]+"
)
_REWRITTEN_FILES = "_rewritten_files"
# Above these limits, a patch falls back to a full table rewrite and a key lookup to a full table scan.
_MAX_REWRITTEN_FILES = 4096
_MAX_LISTED_KEYS = 10_000


class Commit(NamedTuple):
    """A completed write."""

    number: int
    mode: str
    write_id: str
    path: str

    @property
    def first_number(self) -> int:
        """The lowest commit number this commit supersedes, or its own number if it supersedes none."""
        if self.mode in ("append", "patch"):
            return self.number
        return 0 if self.mode == "replace" else int(self.mode.removeprefix("fold"))


class Table:
    """A directory with at most ``max_parts`` active commits.

    If ``schema`` is set, writes are conformed to it and the table reads as empty before the first write.
    """

    row_group_bytes = 128 << 20

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        max_parts: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.max_parts = max_parts
        self._written_here: set[str] = set()

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not change the returned DataFrame."""
        return self._combined(self.parts())

    def append(self, df: DataFrame, write_id: str | None = None) -> None:
        """Append rows, unless ``write_id`` is already committed."""
        if not self.holds(write_id):
            self._fold_if_full()
            self._write(self._arranged(df), "append", write_id)

    def replace(self, df: DataFrame, write_id: str | None = None) -> None:
        """Overwrite the table, unless ``write_id`` is already committed."""
        if not self.holds(write_id):
            self._write(self._arranged(df), "replace", write_id)

    def holds(self, write_id: str | None) -> bool:
        """Return whether ``write_id`` is in the recent commit history."""
        return bool(write_id) and any(
            commit.write_id == write_id for commit in self._history()
        )

    def written_by(self, write_id: str) -> DataFrame:
        """Return the rows committed with ``write_id``."""
        return self._read(
            [commit for commit in self._history() if commit.write_id == write_id]
        )

    def parts(self) -> list[Commit]:
        """List the active commits, oldest first."""
        return _get_active_commits(self._history())

    def superseded(self) -> list[Commit]:
        """List the superseded commits that have not been cleaned up yet."""
        history = self._history()
        return sorted(set(history) - set(_get_active_commits(history)))

    def patch(
        self,
        find_changes: Callable[[DataFrame], DataFrame],
        apply_changes: Callable[[DataFrame, DataFrame], DataFrame],
        write_id: str,
    ) -> None:
        """Rewrite only the files affected by a set of changes, unless ``write_id`` is already committed.

        ``find_changes`` receives the table with a ``file_name`` column and returns the changes, each with its target
        file, if any. ``apply_changes`` receives the rows of those files and the changes, and returns the replacement
        rows. It may add a string column that can be read with ``read_noted``.
        """
        if self.holds(write_id):
            return
        self._fold_if_full()
        commits = self.parts()
        target_df = self._read(commits)
        file_name = col("_metadata.file_name") if commits else lit("")
        changes_df = find_changes(target_df.withColumn("file_name", file_name))
        file_budget = _MAX_REWRITTEN_FILES - len(self._rewritten_files(commits))
        affected_files = [
            name
            for (name,) in changes_df.select("file_name")
            .dropna()
            .distinct()
            .take(file_budget + 1)
        ]
        if len(affected_files) > file_budget:
            self._write(apply_changes(target_df, changes_df), "replace", write_id)
        else:
            self._write(
                apply_changes(
                    target_df.filter(file_name.isin(affected_files)), changes_df
                ),
                "patch",
                write_id,
                affected_files,
            )

    def read_noted(self, column: str, write_id: str) -> DataFrame:
        """Read the table with the extra column added by the given patch. It is null for rows from other commits."""
        commits = self.parts()
        patch_dirs = [
            f"/{files.name_of(commit.path)}/"
            for commit in commits
            if commit.write_id == write_id
        ]
        df = self._read(
            commits, StructType([*self.schema, StructField(column, StringType())])
        )
        is_from_patch = (
            col("_metadata.file_path").contains(patch_dirs[0])
            if patch_dirs
            else lit(False)
        )
        return df.withColumn(column, when(is_from_patch, col(column)))

    def _history(self) -> list[Commit]:
        commit_dirs = [
            marker.rpartition("/")[0]
            for marker in files.glob(self.spark, f"{self.path}/*/_SUCCESS")
        ]
        return sorted(
            Commit(int(match["number"]), match["mode"], match["write_id"], commit_dir)
            for commit_dir in commit_dirs
            if (match := _COMMIT_NAME_PATTERN.fullmatch(files.name_of(commit_dir)))
        )

    def _rewritten_files(self, commits: list[Commit]) -> list[str]:
        manifest_paths = [
            f"{commit.path}/{_REWRITTEN_FILES}"
            for commit in commits
            if commit.mode == "patch"
        ]
        return [
            name
            for path in manifest_paths
            for name in files.read_text(self.spark, path).split()
        ]

    def _is_current_file(self, commits: list[Commit]) -> str:
        """Return a SQL predicate excluding files replaced by patches. Spark prunes them without opening them."""
        excluded_sql = ", ".join(map(sql_text.string, self._rewritten_files(commits)))
        return (
            f"_metadata.file_name NOT IN ({excluded_sql})" if excluded_sql else "true"
        )

    def _read(
        self, commits: list[Commit], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if commits:
            df = self.spark.read.load(
                [commit.path for commit in commits], "parquet", schema
            )
            return df.filter(self._is_current_file(commits))
        if schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return create_local_df(self.spark, [], schema)

    def _combined(self, commits: list[Commit]) -> DataFrame:
        return self._read(commits)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema) if self.schema else df

    def _folded(self, commits: list[Commit]) -> DataFrame:
        return self._arranged(self._combined(commits))

    def _fold_if_full(self) -> None:
        """Compact recent commits once the table reaches ``max_parts``.

        To limit write amplification, compaction starts at the first commit no larger than all later ones combined.
        It runs before a write, never after, so the latest write ID always remains in the history.
        """
        commits = self.parts()
        if len(commits) < self.max_parts:
            return
        sizes = [files.get_size_bytes(self.spark, commit.path) for commit in commits]
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(commits) - 2,
        )
        if any(commit.mode == "patch" for commit in commits[start_index:]):
            start_index = 0
        self._write(
            self._folded(commits[start_index:]),
            f"fold{commits[start_index].first_number}",
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        write_id: str | None = None,
        rewritten_files: Sequence[str] = (),
    ) -> None:
        history = self._history()
        commit_number = history[-1].number + 1 if history else 1
        name = f"{commit_number:08d}-{mode}-{resolve_write_id(write_id)}-{uuid.uuid4().hex[:8]}"
        if mode == "patch":
            files.write_text(
                self.spark,
                f"{self.path}/{name}/{_REWRITTEN_FILES}",
                "\n".join(rewritten_files),
            )
        df.write.option("parquet.block.size", self.row_group_bytes).save(
            f"{self.path}/{name}", "parquet", "append"
        )
        if not files.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
            raise RuntimeError(
                "Tables need mapreduce.fileoutputcommitter.marksuccessfuljobs to be true"
            )
        self._written_here.add(name)
        if mode not in ("append", "patch"):
            self._retire(sorted(set(history) - set(_get_active_commits(history))))

    def _retire(self, commits: list[Commit]) -> None:
        """Delete the given commits if this instance wrote them. Archive those from earlier runs under ``_versions``."""
        for commit in commits:
            name = files.name_of(commit.path)
            if name in self._written_here:
                self._written_here.remove(name)
                file_system, path = files.resolve_hadoop_path(self.spark, commit.path)
                file_system.delete(path, True)
            else:
                files.move(
                    self.spark, commit.path, f"{self.path}/{VERSIONS_DIR}/{name}"
                )


def _get_active_commits(history: list[Commit]) -> list[Commit]:
    active_commits: list[Commit] = []
    for commit in history:
        active_commits = [
            *(prev for prev in active_commits if prev.number < commit.first_number),
            commit,
        ]
    return active_commits


class MergeOnReadTable(Table):
    """A keyed table that supports frequent updates without a rewrite for each one.

    ``merge`` must reduce rows to one version per key, regardless of their order or batching. Each batch of changes
    is pre-merged and appended, then merged with the other commits on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 32,
    ):
        super().__init__(spark, path, schema, max_parts)
        self.merge = merge

    def _combined(self, commits: list[Commit]) -> DataFrame:
        return (
            self.merge(self._read(commits)) if len(commits) > 1 else self._read(commits)
        )


class StateTable(MergeOnReadTable):
    """A merge-on-read table optimized for looking up a few keys per micro-batch.

    Rows are sorted by their columns in schema order and stored in small row groups, so a lookup reads only the
    pages containing the requested values of the first column.
    """

    row_group_bytes = 8 << 20

    def matching(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the merged state for the keys present in ``df``. ``keys`` must start with the table's first column.

        ``merge`` must not combine rows with different values of ``keys``.
        """
        state_df = self._read(self.parts())
        keys_df = materialize_if_large(df.select(*keys).distinct())
        if not is_small(state_df):
            leading_keys = (
                keys_df.select(col(keys[0]).cast("string"))
                .distinct()
                .take(_MAX_LISTED_KEYS + 1)
            )
            if (
                0 < len(leading_keys) <= _MAX_LISTED_KEYS
                and (None,) not in leading_keys
            ):
                key_type = self.schema[keys[0]].dataType.simpleString()
                values_sql = ", ".join(
                    f"CAST({sql_text.string(value)} AS {key_type})"
                    for (value,) in leading_keys
                )
                state_df = state_df.filter(f"{keys[0]} IN ({values_sql})")
        return self.merge(null_safe_join(state_df, keys_df, keys, "left_semi"))

    def touched_by(self, write_id: str, keys: Sequence[str]) -> DataFrame:
        """Return the merged state for the keys updated by the given write."""
        df = self.written_by(write_id)
        return (
            df
            if [commit.write_id for commit in self.parts()] == [write_id]
            else self.matching(df, keys)
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema).sortWithinPartitions(
            self.schema.names[0]
        )

    def _folded(self, commits: list[Commit]) -> DataFrame:
        return conform_to_schema(self._combined(commits), self.schema).orderBy(
            *self.schema.names
        )
