"""Test that each corpus query matches its cross-check SQL in DuckDB, comparing the columns that the SQL returns."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_DOCUMENTS, prose
from tests.support import assert_same_rows
from wearwatch.llm import cross_checks, queries

CASES = {
    queries.source_mix: cross_checks.MIX_TARGETS,
    queries.rule_verdicts: cross_checks.RULE_VERDICTS,
    queries.language_model_scores: cross_checks.UNIGRAM_SCORES,
    queries.near_duplicate_groups: cross_checks.NEAR_DUPLICATE_GROUPS,
    queries.benchmark_overlap: cross_checks.BENCHMARK_OVERLAP,
    queries.archived_pages: cross_checks.ARCHIVED_PAGES,
    queries.secret_findings: cross_checks.KNOWN_SECRETS,
}

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# These are fake credentials for testing.
TEXT_WITH_SECRETS = f"é😀 TOKEN = '{'0a' * 16}' secret:short AKIA{'Q7' * 6} AKIA7 Api_Key\":\"made/up+key\" {'f' * 31}"
EDGE_CASE_TABLES = {
    "documents": [
        *EDGE_CASE_DOCUMENTS,
        (20, f"{prose(1, 80).upper()} and more", "b"),
        (
            21,
            f"{prose(1, 80)} and more and yet a few more words at its very end here",
            "c",
        ),
        (22, "# buy now ! " * 30, "c"),
        (23, TEXT_WITH_SECRETS, "d"),
    ],
    "benchmark": [
        (9, prose(1, 30)),
        (10, prose(1, 12)),
        (11, "one!"),
        (12, None),
        (13, "?"),
        (None, prose(4, 10)),
    ],
    "pages": [
        *(
            (page_id, "https://example.org/", "é" * 500)
            for page_id in (1, 3, 3, 2, None)
        ),
        *((page_id, None, "x" * 999) for page_id in (4, 5)),
        (6, "https://example.org/", None),
        (7, "https://example.org/", ""),
    ],
}


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


@pytest.fixture(scope="module")
def data_dirs(sample_dir, tmp_path_factory):
    def write_tables(tables):
        data_dir = tmp_path_factory.mktemp("corpus")
        for name, schema in SCHEMAS.items():
            rows = [
                dict(zip(schema.names, row, strict=True))
                for row in tables.get(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet"
            )
        return str(data_dir)

    return {
        "sample": sample_dir,
        "odd": write_tables(EDGE_CASE_TABLES),
        "empty": write_tables({}),
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected cases concurrently, since each one uses only a single core."""

    def run_query(query, data):
        return query(spark.newSession(), data_dirs[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", CASES)
def test_query_matches_cross_check_sql(results, data_dirs, query, data):
    expected = run_sql(CASES[query], data_dirs[data])

    assert_same_rows(
        results[query, data].result().select(expected.column_names), expected
    )
