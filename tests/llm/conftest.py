import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import write_tables


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write small synthetic corpus tables covering edge cases and return their path."""
    return write_tables(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session", params=["odd_corpus", "supplied"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str]:
    """Return the corpus texts keyed by ``doc_id``, with nulls replaced by empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    }
