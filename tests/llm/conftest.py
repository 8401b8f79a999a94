"""Fixtures for the training-data operators."""

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df
from tierline.llm.datasets import read_documents, read_labels


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents with extra columns that collide with output and likely temporary columns."""
    conflicting_names = """token_ids n_tokens start shard kept rejected_by counts label toxic grade family
        fingerprint root component_id row identity place contaminated item_id weight decoded score
        lang_pred N_WORDS origin""".split()
    extra_exprs = [f"'extra' AS {name}" for name in conflicting_names]
    return create_documents_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *extra_exprs, "map(1, 2) AS `odd.name`"
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return read_documents(spark, sample_dir)


@pytest.fixture(scope="session")
def sample_labels(spark, sample_dir):
    return read_labels(spark, sample_dir)
