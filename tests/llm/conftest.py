"""Shared tokenizer and edge-case corpus fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("Set TOKENIZER_DIR to the folder of tokenizer files", pytrace=False)
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents([])


@pytest.fixture
def many_tasks(configure):
    """Prevent AQE from coalescing small shuffle partitions into a single task."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
