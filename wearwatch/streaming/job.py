"""Shared infrastructure for streaming jobs: output folder, checkpointing and idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wearwatch.functions.skew import top_per_group
from wearwatch.runtime.scratch import scratch_scope
from wearwatch.sources.folder import Folder


class StreamJob(ABC):
    """Base class for jobs that incrementally update output tables from a stream.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Every write uses that ID as
    its idempotency key, so writes that already committed are skipped. The checkpoint is stored alongside the
    tables because batch IDs are only meaningful relative to that checkpoint.
    """

    output_mode = "append"

    def __init__(self, folder: Folder):
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before micro-batches are written."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write one micro-batch to the output tables, using ``batch_id`` as the idempotency key for every write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all data processed so far."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the streaming query. ``trigger`` arguments are passed to ``DataStreamWriter.trigger``."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            with scratch_scope():
                self.write_batch(batch_df, f"batch-{batch_number:012d}")

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = writer.option("checkpointLocation", (self.folder / "checkpoint").path)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()


class UpsertTable:
    """A table that keeps the row from the latest micro-batch for each key."""

    def __init__(self, folder: Folder, name: str, columns: str, keys: Sequence[str]):
        schema = StructType.fromDDL(f"{columns}, batch_id string")
        get_latest_per_key = partial(top_per_group, keys=keys, order=[desc("batch_id")])
        self.table = folder.merged_table(name, schema, get_latest_per_key)

    def upsert(self, updates_df: DataFrame, batch_id: str) -> None:
        """Insert or update the rows for the keys changed in a micro-batch."""
        self.table.append(updates_df.withColumn("batch_id", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.table.read().drop("batch_id")
