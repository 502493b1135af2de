"""Archive web pages as WARC 1.1 records in seekable Zstandard bundles, with random-access reads.

An archive is a directory. ``bundles`` holds ``.warc.zst`` files whose frames each contain whole records. ``index``
is a Parquet table that maps each record ID to its bundle, frame and offset within that frame.

Tasks write bundles directly. A bundle is renamed to its content hash only once it is complete, and is visible to
readers only if the committed index references it. Failed, retried or speculative tasks are therefore safe.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    str_to_map,
    struct,
    to_json,
    when,
)

from wearwatch.llm.arrays import sizes_to_offsets, slice_by_size
from wearwatch.llm.rows import join_lookup
from wearwatch.llm.seekable import SeekableReader, SeekableWriter
from wearwatch.runtime.files import resolve_hadoop_path
from wearwatch.runtime.scratch import materialize
from wearwatch.runtime.shipping import register_pickle_by_value
from wearwatch.runtime.sizing import get_shuffle_partitions

register_pickle_by_value(__name__)

_INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END, _BLANK_LINE = "\r\n", "\r\n\r\n"
_FRAMES_PER_READ = 4


@dataclass(frozen=True)
class WarcSettings:
    """Payloads of at least ``min_revisit_bytes`` are deduplicated. ``frame_bytes`` is the target frame size."""

    min_revisit_bytes: int = 1000
    frame_bytes: int = 256 << 10
    bundle_frames: int = 4096
    level: int = 3


@dataclass(frozen=True)
class WarcArchive:
    """A WARC archive at ``uri``, which must be accessible to both Spark and PyArrow on every executor."""

    spark: SparkSession
    uri: str

    @classmethod
    def open(cls, spark: SparkSession, archive_dir: str) -> WarcArchive:
        """Return a handle to the archive in ``archive_dir``."""
        file_system, path = resolve_hadoop_path(spark, archive_dir)
        return cls(spark, file_system.makeQualified(path).toString())

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        archive_dir: str,
        captured_at: datetime | None = None,
        settings: WarcSettings = WarcSettings(),
    ) -> WarcArchive:
        """Write one record per ``page_id``, ``url``, ``html`` row. ``archive_dir`` must not contain an archive yet.

        Payloads that meet the size threshold are deduplicated: the highest page ID becomes the response and the rest
        become revisits. Null IDs sort lowest, and ties go to the highest record ID. Duplicate rows produce identical
        records. Null ``html`` becomes an empty payload, null ``url`` becomes ``about:blank``, and line breaks in
        URLs are percent-encoded. Other columns are ignored, and empty input produces an empty index.
        """
        archive = cls.open(pages.sparkSession, archive_dir)
        records = _serialize_records(
            _with_originals(pages, settings), captured_at or datetime.now(UTC)
        )
        base_uri = archive._bundles_uri()

        def write_bundles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frames = (
                batch[row_slice]
                for batch in batches
                for row_slice in slice_by_size(
                    pc.binary_length(batch["record"]).to_numpy(), settings.frame_bytes
                )
            )
            for first in frames:
                yield _write_bundle(
                    chain([first], islice(frames, settings.bundle_frames - 1)),
                    base_uri,
                    settings.level,
                )

        records.mapInArrow(write_bundles, _INDEX_SCHEMA).write.parquet(
            f"{archive.uri}/index"
        )
        return archive

    def index(self) -> DataFrame:
        """Return each record's ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.uri}/index")

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read all records, or those whose index row matches ``predicate``, fetching only the required frames.

        Returns ``record_id``, ``page_id``, ``url``, ``record_type``, the ``original_id`` that a revisit refers to,
        all ``headers``, and the ``payload``, which is empty for a revisit.
        """
        base_uri = self._bundles_uri()

        def fetch_records(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = (entry for batch in batches for entry in batch.to_pylist())
            for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
                yield from _read_bundle(bundle_entries, f"{base_uri}/{bundle}")

        entries = self.index() if predicate is None else self.index().filter(predicate)
        frame_group = expr(f"frame div {_FRAMES_PER_READ}")
        partitioned = entries.drop("record_id", "page_id").repartition(
            get_shuffle_partitions(self.spark), "bundle", frame_group
        )
        records = partitioned.sortWithinPartitions("bundle", "frame").mapInArrow(
            fetch_records, "header string, payload binary"
        )
        headers = col("headers")
        return records.withColumn(
            "headers", str_to_map("header", lit(_LINE_END), lit(": "))
        ).select(
            headers["WARC-Record-ID"].alias("record_id"),
            headers["Page-ID"].cast("long").alias("page_id"),
            headers["WARC-Target-URI"].alias("url"),
            headers["WARC-Type"].alias("record_type"),
            headers["WARC-Refers-To"].alias("original_id"),
            "headers",
            "payload",
        )

    def audit(self) -> DataFrame:
        """Read all records and resolve each revisit to its original response.

        Returns ``page_id``, the ``payload_bytes`` and SHA-1 ``payload_digest`` of the stored payload,
        ``record_type``, and ``refers_to``, the original page ID for a revisit.
        """
        metrics = {
            "payload_bytes": octet_length("payload").cast("long"),
            "payload_digest": sha1("payload"),
        }
        records = materialize(
            self.read().withColumns(metrics).drop("url", "headers", "payload")
        )
        responses = records.filter("record_type = 'response'")
        revisits = records.filter("record_type = 'revisit'")
        originals = responses.selectExpr(
            "record_id AS original_id", "page_id AS refers_to", *metrics
        ).distinct()
        referenced_originals = materialize(
            originals.join(revisits.select("original_id").distinct(), "original_id")
        )
        resolved = join_lookup(
            revisits.drop(*metrics), referenced_originals, "original_id", "left"
        )
        pages = resolved.unionByName(responses, allowMissingColumns=True)
        return pages.select("page_id", *metrics, "record_type", "refers_to")

    def _bundles_uri(self) -> str:
        return (
            resolve_hadoop_path(self.spark, f"{self.uri}/bundles")[1]
            .toUri()
            .toASCIIString()
        )


def _with_originals(pages: DataFrame, settings: WarcSettings) -> DataFrame:
    """Add the ``original`` record ID for duplicate payloads. Duplicate detection shuffles digests, not payloads."""
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    payloads = pages.select(
        col("page_id").cast("long"),
        coalesce(url, lit("about:blank")).alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    # Build a name-based (version 3) UUID: an MD5 hash with the version and variant digits set.
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = payloads.withColumn("record_id", record_id)

    by_digest = records.filter(
        octet_length("payload") >= settings.min_revisit_bytes
    ).groupBy("digest")
    latest = by_digest.agg(
        F.max(struct("page_id", "record_id")).alias("newest"),
        count("*").alias("copies"),
    )
    originals = materialize(
        latest.filter("copies > 1").select(
            "digest", col("newest.record_id").alias("original")
        )
    )
    return join_lookup(records, originals, "digest", "left")


def _serialize_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Serialize each page as a binary WARC ``record``. Revisits keep the HTTP header but omit the payload."""
    is_revisit = coalesce(col("original") != col("record_id"), lit(False))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": octet_length("payload"),
        },
    )
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": col("url"),
            "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, col("original")),
            "Page-ID": col("page_id"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header) + octet_length(stored_payload),
        },
    )
    record = concat(warc_header, http_header, stored_payload, lit(_BLANK_LINE.encode()))
    return pages.select("record_id", "page_id", record.alias("record"))


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block: ``first_line``, one line per non-null field, and a terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END)).cast("binary")


def _write_bundle(
    frames: Iterable[pa.RecordBatch], base_uri: str, level: int
) -> pa.RecordBatch:
    """Write one bundle and return its index rows."""
    file_system, bundles_dir = FileSystem.from_uri(base_uri)
    file_system.create_dir(bundles_dir)
    temp_path = f"{bundles_dir}/.{uuid.uuid4().hex}.unfinished"
    content_hash = hashlib.sha256()
    entries = []
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        writer = SeekableWriter(stream, level)
        for frame in frames:
            records = frame["record"].to_pylist()
            content, offsets = b"".join(records), sizes_to_offsets(
                [len(record) for record in records]
            )
            content_hash.update(content)
            locations = {
                "frame": np.full(len(frame), writer.add_frame(content), np.int32),
                "offset": offsets[:-1],
                "length": np.diff(offsets),
            }
            # Copy the IDs so the slices do not keep their parent batch in memory.
            ids = {
                name: pa.concat_arrays([frame[name]])
                for name in ("record_id", "page_id")
            }
            entries.append(pa.record_batch(ids | locations))
        writer.finish()
    bundle_name = f"{content_hash.hexdigest()[:32]}.warc.zst"
    file_system.move(temp_path, f"{bundles_dir}/{bundle_name}")
    index = pa.concat_batches(entries)
    return index.add_column(2, "bundle", pa.repeat(bundle_name, len(index)))


def _read_bundle(entries: Iterable[dict], uri: str) -> Iterator[pa.RecordBatch]:
    """Yield the WARC header fields and payloads for the given index entries, one batch per frame."""
    file_system, path = FileSystem.from_uri(uri)
    blank_line = _BLANK_LINE.encode()
    with file_system.open_input_file(path) as file:
        reader = SeekableReader(file)
        for frame_index, frame_entries in groupby(entries, itemgetter("frame")):
            content, headers, payloads = reader.frame(frame_index), [], []
            for entry in frame_entries:
                record = content[
                    entry["offset"] : entry["offset"]
                    + entry["length"]
                    - len(blank_line)
                ]
                header, _, payload = record.split(blank_line, 2)
                headers.append(header.decode(errors="replace").partition(_LINE_END)[2])
                payloads.append(payload)
            yield pa.record_batch(
                {
                    "header": pa.array(headers),
                    "payload": pa.array(payloads, pa.binary()),
                }
            )
