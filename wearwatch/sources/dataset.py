"""Output datasets for downstream tools. Each is a directory at a fixed path containing only the latest write.

A new version is fully staged under the sibling ``_versions`` directory, then swapped with the current one. An
interruption leaves the old version or the new one, never a mix; if it happens between the two moves, the next write
completes the swap. Previous versions stay under ``_versions`` for a retention job. A dataset supports only one
writer at a time.
"""

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count_if
from pyspark.sql.types import StructType

from wearwatch.functions.frames import conform_to_schema
from wearwatch.runtime import files

WRITE_ID_PATTERN = r"[\w.-]+"
VERSIONS_DIR = "_versions"
_MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options needed to round-trip data through it."""

    name: str
    options: Mapping[str, object] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
# Standard CSV with a header. Leading and trailing whitespace is preserved.
CSV = FileFormat(
    "csv",
    {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
)
FILE_FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV)}


def resolve_write_id(write_id: str | None = None) -> str:
    """Return the write ID after validating it for use in a directory name, or generate one if none is given."""
    if write_id and not re.fullmatch(WRITE_ID_PATTERN, write_id):
        raise ValueError(
            f"A write id may hold letters, digits, '_', '.' and '-', unlike {write_id!r}"
        )
    return write_id or uuid.uuid4().hex[:12]


class Dataset:
    """A versioned output directory at ``path``. If ``schema`` is set, writes are conformed to it by column name."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        parent, _, name = path.rpartition("/")
        self._versions = f"{parent}/{VERSIONS_DIR}/{name}"
        self._ready = f"{self._versions}/ready"

    def read(self) -> DataFrame:
        """Read the dataset with the schema it was written with. The DataFrame is valid until the next write."""
        manifest = self._manifest()
        if not manifest:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        reader = self.spark.read.options(**manifest["options"], pathGlobFilter="part-*")
        return reader.load(
            self.path, manifest["format"], StructType.fromJson(manifest["schema"])
        )

    def holds(self, write_id: str | None) -> bool:
        """Return whether the current version was written with ``write_id``."""
        return bool(write_id) and self._manifest().get("write_id") == write_id

    def replace(self, df: DataFrame, write_id: str | None = None) -> None:
        """Overwrite the dataset, unless the current version was written with ``write_id``."""
        write_id = resolve_write_id(write_id)
        if not self._awaits(write_id):
            return
        df = conform_to_schema(df, self.schema) if self.schema else df
        csv_string_cols = [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and self.file_format == CSV
        ]
        # Enable multiLine only if values contain line breaks, since it prevents splitting a file across tasks.
        observation = Observation()
        if csv_string_cols:
            df = df.observe(
                observation,
                count_if(concat_ws("", *csv_string_cols).rlike("[\r\n]")).alias(
                    "broken"
                ),
            )
        staging_dir = f"{self._versions}/draft-{uuid.uuid4().hex}"
        df.write.save(staging_dir, self.file_format.name, **self.file_format.options)
        self._take(
            staging_dir,
            df.schema,
            write_id,
            (
                {"multiLine": observation.get.get("broken") != 0}
                if csv_string_cols
                else {}
            ),
        )

    def adopt(self, staging_dir: str, write_id: str) -> None:
        """Overwrite the dataset with a fully written directory.

        The directory must be on the same file system, and its files must have one line per row.
        """
        if self._awaits(write_id):
            self._take(staging_dir, self.schema, write_id, {})

    def _awaits(self, write_id: str) -> bool:
        if files.exists(self.spark, self._ready):
            self._change_places()
        manifest = self._manifest()
        if not manifest and files.glob(self.spark, f"{self.path}/*"):
            raise FileExistsError(
                f"{self.path} holds files that were not written as this dataset"
            )
        return manifest.get("write_id") != write_id

    def _take(
        self,
        staging_dir: str,
        schema: StructType,
        write_id: str,
        read_options: Mapping[str, object],
    ) -> None:
        manifest = {
            "write_id": write_id,
            "format": self.file_format.name,
            "options": {**self.file_format.options, **read_options},
            "schema": schema.jsonValue(),
        }
        files.write_text(
            self.spark, f"{staging_dir}/{_MANIFEST_FILE}", json.dumps(manifest)
        )
        files.move(self.spark, staging_dir, self._ready)
        self._change_places()

    def _change_places(self) -> None:
        """Promote the staged version to the dataset path. Externally added files keep their paths."""
        if files.exists(self.spark, self.path):
            for name in map(files.name_of, files.glob(self.spark, f"{self.path}/*")):
                if not name.startswith("part-") and name not in (
                    _MANIFEST_FILE,
                    "_SUCCESS",
                ):
                    files.move(
                        self.spark, f"{self.path}/{name}", f"{self._ready}/{name}"
                    )
            files.move(
                self.spark,
                self.path,
                f"{self._versions}/until-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}",
            )
        files.move(self.spark, self._ready, self.path)

    def _manifest(self) -> dict:
        path = f"{self.path}/{_MANIFEST_FILE}"
        return (
            json.loads(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else {}
        )
