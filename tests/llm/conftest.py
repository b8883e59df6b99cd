"""Fixtures for the sample corpus and small document DataFrames."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a DataFrame from (doc_id, text) rows.

    Extra columns share the names of the operators' internal columns, to expose name collisions.
    """

    def make_documents(rows):
        docs_df = spark.createDataFrame(
            list(rows), "doc_id long, text string"
        ).repartition(3)
        extra_columns = "key salt copy counts spans row fingerprint score kept tokens block rank prediction".split()
        return docs_df.selectExpr(
            "*", *(f"'extra' AS {name}" for name in extra_columns)
        )

    return make_documents
