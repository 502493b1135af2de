"""Test the command-line interface for the corpus queries."""

import pytest

from tests.support import load
from wearwatch.llm.__main__ import main


def test_query_writes_result_and_archive(spark, sample_dir, tmp_path):
    main(["archived_pages", sample_dir, str(tmp_path)])

    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        load(sample_dir, "pages")
    )
    assert list(tmp_path.glob("archive/bundles/*.warc.zst"))


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])

    assert "near_duplicate_groups" in capsys.readouterr().out
