import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    """Return the path of the dataset with nulls, falling back to the regular dataset of the same size."""
    return str(data_root / ("odd" if (data_root / "odd").is_dir() else "sf0.01"))
