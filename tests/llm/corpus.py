"""Helpers for building small test corpora. All text in this directory is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "id tag row row_no kept size count digest node label group shard slot lane draw copies score"
    " name recipe key start weight"
).split()


def words(count: int, seed: int, alphabet: str = "abcdefghiklmnoprstu") -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def random_prose(count: int, seed: int, alphabet: str = "abcdefghiklmnoprstu") -> str:
    """Generate random text with 10 words per sentence and 40 words per paragraph."""
    tokens = words(count, seed, alphabet)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text."""
    tokens = text.split(" ")
    positions = random.Random(seed).sample(range(len(tokens)), num_replacements)
    for position, word in zip(positions, words(num_replacements, seed, "qvwxyz")):
        tokens[position] = word
    return " ".join(tokens)


def split_paragraphs(text: str | None) -> frozenset[bytes]:
    """Return the distinct non-blank lines, splitting lines over 512 bytes into sentences."""
    paragraphs = set()
    for line in map(bytes.strip, (text or "").encode().split(b"\n")):
        sentences = re.split(r"(?<=[.!?] )|(?<=[。！？])", line.decode())
        paragraphs |= (
            {part.encode().strip() for part in sentences} if len(line) > 512 else {line}
        )
    return frozenset(paragraphs - {b""})


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame from the texts, with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def read_document_rows(
    data_dir: str, columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of the ``documents`` table in ``data_dir`` as row tuples."""
    table = pq.read_table(Path(data_dir, "documents.parquet"), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


_ARTICLE = random_prose(200, 1)
_PASSAGE = random_prose(60, 2)

EDGE_CASE_ROWS = [
    (1, None, "xx", "web"),
    (2, "", "xx", "web"),
    (3, " \t\r\n\x0b\x0c ", None, None),
    (4, "One", "xx", ""),
    (5, "one", "xx", "Web"),
    (6, _ARTICLE, "xx", "web"),
    (6, _ARTICLE, "xx", "web"),
    (7, _ARTICLE.upper(), "xx", "books"),
    (8, replace_words(_ARTICLE, 2, 3), None, "books"),
    (9, _ARTICLE.replace(" ", " \t"), "xx", None),
    (10, f"{random_prose(80, 4)} {_PASSAGE}", "xx", "web"),
    (10, f"{_PASSAGE}\n{random_prose(90, 5)}", "xx", "web"),
    (None, random_prose(70, 6), "xx", "web"),
    (None, random_prose(70, 6), "xx", "books"),
    (None, random_prose(75, 7), "xx", "web"),
    (None, None, None, None),
    (-5, random_prose(120, 8, "абвгдежзиклмно"), "yy", "книги"),
    (2**62, random_prose(120, 8, "абвгдежзиклмно").upper(), "yy", "\U0001f4da"),
    (11, "12 345 -- ?! \U0001f600", "xx", "￿"),
    (12, "no break here \x00 nul\x00 \x1c \x85 İ ß <|endoftext|>", "xx", "web"),
    (13, "ab" * 400, "xx", "web"),
    (14, "again " * 300, "xx", "web"),
    (15, random_prose(180_000, 9) + " " + _PASSAGE, "xx", "books"),
    (16, random_prose(50, 10), "xx", "web"),
    (16, random_prose(50, 10), "xx", "web"),
]
