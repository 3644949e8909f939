"""Helpers for generating synthetic test data and reading the sample tables as plain rows."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Text fragments that tokenizers and splitters treat specially.
EDGE_CASE_FRAGMENTS = [
    *[
        "a",
        "The",
        "word",
        "ing",
        "é",
        "Ü",
        "ß",
        "İ",
        "日本語",
        "😀",
        "e\u0301",
        "7",
        "2024",
    ],
    *[
        "'",
        "'s",
        "'ll",
        "l",
        ".",
        "!!",
        "<|",
        "<|endoftext|>",
        "endoftext",
        "|>",
        "<s>",
        "▁",
    ],
    *[
        " ",
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
    ],
    *["\u00a0", "\u2003", "\u2028", "\u3000", "\ufeff"],
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t ",
    "one",
    "x" * 40_000,
    " " * 40_000 + "end",
    "long text " * 9_000,
    "日本語のテキスト。" * 3_000,
]


def generate_edge_case_texts(
    count: int, max_fragments: int, seed: int = 0
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghilmnoprstu"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with sequential IDs starting at 0."""
    return create_documents_with_ids(spark, list(enumerate(texts)))


def create_documents_with_ids(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def collect_sorted(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
