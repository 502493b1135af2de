"""The store: the fact table, engine dimension and anomaly log, registered in the Spark catalog."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearwatch.functions import sql_text
from wearwatch.runtime.files import resolve_hadoop_path, name_of
from wearwatch.schema import (
    ANOMALY_LOG,
    ENGINE_SUMMARY,
    FACT_READINGS,
    REJECTED_UPDATES,
)
from wearwatch.sources.folder import Folder
from wearwatch.sources.table import Table

_SCHEMAS = {
    "fact_readings": FACT_READINGS,
    "engine_summary": ENGINE_SUMMARY,
    "anomaly_log": ANOMALY_LOG,
}


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a persistent view or alter it atomically. ``CREATE OR REPLACE`` would drop it first."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


class CatalogTable(Table):
    """A table that any session can query by name through a view over its current files.

    The directory is the source of truth. The view is refreshed in a single statement on initialization and after
    every write, so readers see either the old snapshot or the new one.
    """

    def __init__(self, folder: Folder, database: str, name: str, schema: StructType):
        super().__init__(folder.spark, (folder / name).path, schema)
        self.name = f"{sql_text.quote_identifier(database)}.{name}"
        file_system, path = resolve_hadoop_path(self.spark, self.path)
        file_system.mkdirs(path)
        self._declare()

    def _write(
        self,
        df: DataFrame,
        mode: str,
        write_id: str | None = None,
        rewritten_files: Sequence[str] = (),
    ) -> None:
        super()._write(df, mode, write_id, rewritten_files)
        self._declare()

    def _declare(self) -> None:
        commits = self.parts()
        select_list = ", ".join(
            f"CAST({field.name if commits else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        )
        path_glob = sql_text.quote_identifier(
            f"{self.path}/{{{','.join(name_of(commit.path) for commit in commits)}}}"
        )
        source_sql = (
            f"FROM parquet.{path_glob} WHERE {self._is_current_file(commits)}"
            if commits
            else "WHERE false"
        )
        define_view(self.spark, self.name, f"SELECT {select_list} {source_sql}")


class Store:
    """Open the store in ``folder``, registering its tables if they do not exist.

    ``quarantine`` holds exported rows rejected from the fact table, along with their ``outcome``.
    If ``database`` is omitted, a name is derived from the location so that two stores never share tables.
    """

    def __init__(self, folder: Folder, database: str | None = None):
        self.spark = folder.spark
        # Fully qualify the path, since other sessions would resolve a relative one against their working directory.
        file_system, path = resolve_hadoop_path(self.spark, folder.path)
        self.folder = Folder(self.spark, file_system.makeQualified(path).toString())
        self.database = (
            database
            or f"fleet_{hashlib.sha256(self.folder.path.encode()).hexdigest()[:16]}"
        )
        location = sql_text.string(self.folder.path)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_text.quote_identifier(self.database)} LOCATION {location}"
        )
        self.tables = {
            name: CatalogTable(self.folder, self.database, name, schema)
            for name, schema in _SCHEMAS.items()
        }
        self.fact, self.summary, self.log = self.tables.values()
        self.quarantine = self.folder.table("quarantine", REJECTED_UPDATES)

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view in the store."""
        return f"{sql_text.quote_identifier(self.database)}.{name}"
