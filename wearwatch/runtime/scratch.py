"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage, protects it from executor loss and gives Spark accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wearwatch.runtime.files import resolve_hadoop_path

# Small row groups let scans split evenly across tasks, even if the written partitions were skewed.
_ROW_GROUP_BYTES = 16 << 20

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wearwatch-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/wearwatch-{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, parent_dir: str | None = None) -> str:
    """Return a unique path for temporary output under ``parent_dir``, which defaults to the checkpoint directory.

    The path is deleted when the enclosing ``scratch_scope`` exits, or on application exit if no scope is active.
    """
    path = (
        f"{parent_dir}/scratch-{uuid.uuid4().hex}"
        if parent_dir
        else new_temp_path(spark, "scratch")
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if exit_stack := _cleanup_stack.get():
        exit_stack.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return f"{path}/rows"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a ``scratch_folder`` as Parquet and read them back, so they are computed only once."""
    spark = rows.sparkSession
    path = scratch_folder(spark)
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, partitionBy=partition_by
    )
    return spark.read.schema(rows.schema).parquet(path)


def persist_in_scope(rows: DataFrame) -> DataFrame:
    """Persist ``rows`` until the enclosing ``scratch_scope`` exits, preserving partitioning and sort order.

    Lineage is retained, so partitions on a lost executor are recomputed. Outside a scope, falls back to ``materialize``.
    """
    if exit_stack := _cleanup_stack.get():
        exit_stack.callback(rows.unpersist)
        return rows.persist()
    return materialize(rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created in the block. Results used afterwards must not depend on them."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield
