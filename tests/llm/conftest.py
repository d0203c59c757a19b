"""Fixtures for the corpus operators."""

import hypothesis
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)

# Disable deadlines because a property test's first example includes library load time.
hypothesis.settings.register_profile("untimed", deadline=None)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return docs with nulls, empty and long texts, duplicate rows/ids and conflicting columns."""
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
