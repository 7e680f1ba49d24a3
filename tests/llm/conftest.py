import pytest

from gridmetrics.llm import load_ranks
from gridmetrics.llm.queries import BYTE_RANKS_FILE, get_tokenizer_path
from gridmetrics.session import session_settings
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support.frames import create_df


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def awkward_rows():
    return make_edge_case_documents()


@pytest.fixture
def awkward_docs(spark, awkward_rows, no_broadcasts):
    """Yield edge-case documents with conflicting column names, using tiny Arrow batches and no automatic broadcast joins."""
    docs_df = with_conflicting_columns(create_df(spark, DOCS_SCHEMA, awkward_rows))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield docs_df


@pytest.fixture
def no_docs(spark):
    return create_df(spark, DOCS_SCHEMA, [])


@pytest.fixture(scope="session")
def ranks():
    return load_ranks(get_tokenizer_path(BYTE_RANKS_FILE))
