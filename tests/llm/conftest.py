"""Fixtures for directories containing a sample, edge-case or empty ``documents`` table."""

from __future__ import annotations

import pytest

from tests.building import write_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, SCHEMA


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case corpus with extra columns that collide with the operators' column names."""
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    schema = ", ".join([SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMNS)])
    write_rows(
        corpus_dir / "documents.parquet",
        schema,
        [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS],
    )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Corpus with an empty ``documents`` table."""
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    write_rows(corpus_dir / "documents.parquet", SCHEMA, [])
    return str(corpus_dir)


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Corpus directory, parametrized over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
