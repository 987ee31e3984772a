"""End-to-end tests for the corpus CLI commands."""

from __future__ import annotations

import os
from contextlib import nullcontext

import pytest

from tallymill import cli
from tallymill.llm import commands
from tallymill.llm.queries import VOCABULARY_FILE
from tests.building import write_rows
from tests.comparing import assert_rows
from tests.llm.corpus import SCHEMA, random_prose

VOCABULARY = f"$TOKENIZER_DIR/{VOCABULARY_FILE}"

# The last row contains deliberately corrupted synthetic text.
ROWS = [
    (1, random_prose(60, 1), "xx", "a"),
    (2, random_prose(60, 1), "xx", "a"),
    (3, "$$$ " * 20, "yy", "b"),
]


@pytest.fixture
def command(spark, monkeypatch):
    """Callable that runs a CLI command in the shared Spark session and returns its exit code."""
    monkeypatch.setattr(cli, "build_session", lambda *_: nullcontext(spark))
    return lambda *args: cli.main(list(map(os.path.expandvars, args)), areas=[commands])


@pytest.fixture
def table(tmp_path_factory):
    """Factory that writes rows to a ``documents`` table and returns its path."""

    def write_documents(rows: list[tuple]) -> str:
        path = tmp_path_factory.mktemp("table") / "documents.parquet"
        write_rows(path, SCHEMA, rows)
        return str(path)

    return write_documents


@pytest.mark.parametrize(
    ("name", "options", "condition", "expected"),
    [
        ("filter-quality", [], "true", [1, 2]),
        ("drop-copies", [], "true", [2, 3]),
        ("drop-near-copies", ["--shingle-words", "3"], "true", [1, 3]),
        ("cut-passages", ["--words", "30"], "text = ''", [1, 2]),
        ("cut-strings", [], "length(kept) = 0", [2]),
        ("name-languages", [], "nearest = 'xx'", [1, 2]),
        ("fingerprint", [], "fingerprint LIKE '2 %'", [1, 2]),
        ("mix", ["b=1", "--max-epochs", "2"], "true", [3, 3]),
        ("shard", ["1", "1", "1"], "shard = 0", [1, 2, 3]),
        ("tokenize", [VOCABULARY], "size(token_ids) > 60", [1, 2, 3]),
    ],
)
def test_command_writes_expected_documents(
    spark, command, table, output, name, options, condition, expected
):
    assert command(name, table(ROWS), output, *options) == 0
    output_rows = spark.read.parquet(output).filter(condition).collect()
    assert sorted(row.doc_id for row in output_rows) == expected


def test_lists_changes_since_previous_snapshot(spark, command, table, output):
    assert command("list-changes", table(ROWS), output, table(ROWS[:2])) == 0
    added_df = spark.read.parquet(output).selectExpr("doc_id", "size(added)")
    assert_rows(added_df, [(1, 0), (2, 0), (3, 1)])


@pytest.mark.parametrize("form", [[], ["--packed"]])
def test_tokenize_detokenize_round_trip(spark, command, table, tmp_path, output, form):
    assert (
        command("tokenize", table(ROWS), f"{tmp_path}/tokens", VOCABULARY, *form) == 0
    )
    assert command("detokenize", f"{tmp_path}/tokens", output, VOCABULARY) == 0
    assert_rows(spark.read.parquet(output), [row[:2] for row in ROWS])


def test_saved_model_is_reused_for_later_batch(spark, command, table, tmp_path, output):
    model_args = "--model", f"{tmp_path}/model"
    unlabeled_path = table([(7, random_prose(60, 2), None, "a")])
    assert command("name-languages", table(ROWS), f"{tmp_path}/first", *model_args) == 0
    assert command("name-languages", unlabeled_path, output, *model_args) == 0
    assert_rows(spark.read.parquet(output).select("doc_id", "nearest"), [(7, "xx")])
