import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    with_conflicting_columns,
)
from tests.support import load


@pytest.fixture
def odd_documents(spark):
    """Edge cases: null, empty, very long and duplicate texts, null and duplicate IDs, and conflicting column names."""
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_documents(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """The sample corpus texts, keyed by document ID."""
    return load(sample_dir, "documents").set_index("doc_id").text.to_dict()
