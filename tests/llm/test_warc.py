"""Tests for archive round trips, WARC and Zstandard compliance, and random access to records by frame."""

import hashlib
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.samples import prose, with_conflicting_columns
from tests.support import load, collect_tuples
from wearwatch.functions.frames import create_local_df
from wearwatch.llm import queries
from wearwatch.llm.seekable import SeekableReader
from wearwatch.llm.warc import WarcArchive, WarcSettings

SMALL_FRAMES = WarcSettings(frame_bytes=4000, bundle_frames=5)


def make_pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def payload_size_and_digest(html):
    payload = (html or "").encode()
    return len(payload), hashlib.sha1(payload).hexdigest()


def test_sample_pages_round_trip(spark, sample_dir):
    pages = load(sample_dir, "pages")

    archived_df = queries.archived_pages(spark, sample_dir)

    expected = [
        (page_id, *payload_size_and_digest(html))
        for page_id, html in zip(pages.page_id, pages.html)
    ]
    assert sorted(
        collect_tuples(archived_df, "page_id", "payload_bytes", "payload_digest")
    ) == sorted(expected)


def test_archives_edge_cases_and_deduplicates_payloads_of_at_least_1000_bytes(
    large_spark, tmp_path
):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    large_html = "y" * 3_000_000
    # Fake WARC header lines, used to test header injection.
    fake_headers = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    cases = [
        *(
            ((page_id, "http://a.example/", at_threshold), ("revisit", 900))
            for page_id in [None, *range(100, 160)]
        ),
        *[((900, "http://a.example/", at_threshold), ("response", None))] * 2,
        ((1, "http://b.example/", below_threshold), ("response", None)),
        ((2, "http://b.example/", below_threshold), ("response", None)),
        ((3, None, None), ("response", None)),
        ((4, "", ""), ("response", None)),
        ((5, f"http://c.example/ü: {fake_headers}", fake_headers), ("response", None)),
        ((-7, None, large_html), ("revisit", -6)),
        ((-6, None, large_html), ("response", None)),
    ]

    archive = WarcArchive.write(
        make_pages(large_spark, [page for page, _ in cases]), str(tmp_path / "ünï cöde")
    )

    expected = [
        (page_id, *payload_size_and_digest(html), *record)
        for (page_id, _, html), record in cases
    ]
    assert Counter(collect_tuples(archive.audit())) == Counter(expected)
    assert archive.read().agg(F.sum(F.length("payload"))).first()[
        0
    ] == 2000 + 1998 + len(fake_headers) + len(large_html)


def test_bundles_are_standard_zstd_warc_and_support_single_frame_reads(spark, tmp_path):
    rows = [
        (page_id, f"http://a.example/{page_id}", prose(page_id, 200))
        for page_id in range(40)
    ]
    captured_at = datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)
    archive = WarcArchive.write(
        make_pages(spark, rows).coalesce(1), str(tmp_path), captured_at, SMALL_FRAMES
    )

    payloads = []
    bundles = list(tmp_path.glob("bundles/*"))
    for bundle in bundles:
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2026-01-02T03:04:05Z" in header
            )
            assert remaining[length : length + 4] == b"\r\n\r\n"
            payloads.append(remaining[:length].partition(b"\r\n\r\n")[2].decode())
            remaining = remaining[length + 4 :]
    assert sorted(payloads) == sorted(html for _, _, html in rows) and len(bundles) > 2

    entry = archive.index().filter("frame = 2 AND offset > 0").first()
    with (tmp_path / "bundles" / entry.bundle).open("r+b") as file:
        # Corrupt the first frame to verify that it is not read.
        file.write(b"\0" * 50)
    record_df = WarcArchive.open(spark, str(tmp_path)).read(
        col("record_id") == entry.record_id
    )
    assert collect_tuples(
        record_df.select("page_id", "url", col("payload").cast("string"))
    ) == [rows[entry.page_id]]


def test_rejects_file_without_seek_table(tmp_path):
    (tmp_path / "plain.zst").write_bytes(zstandard.compress(b"no table"))

    with (tmp_path / "plain.zst").open("rb") as file, pytest.raises(
        ValueError, match="seek table"
    ):
        SeekableReader(file)


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        WarcArchive.write(make_pages(spark, []), str(tmp_path)).audit().collect() == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        WarcArchive.write(
            make_pages(spark, [(1, "http://a.example/", "x")]), str(tmp_path)
        )
