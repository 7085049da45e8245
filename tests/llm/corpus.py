"""Synthetic documents and helpers for the corpus operator tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_folder, make_df

type Document = tuple[int | None, str | None]

# Pass-through columns whose names collide with the operators' intermediate columns or need quoting.
EXTRA_COLUMNS = (
    "doc",
    "Digest",
    "record",
    "number",
    "row",
    "runs",
    "first",
    "position",
    "_salt",
    "a.b",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ba do ki lu me na po ri su te vo zi"
) -> str:
    """Generate random words from ``syllables``. Each seed gives a different text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank and very long texts, unusual characters, duplicate rows, and duplicate and null IDs."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c\n"),
        (1004, "12 345 -- !!"),
        (1005, generate_text(1005, 60_000)),
        (1006, "x" * 30_000),
        (
            1007,
            "İstanbul ΟΔΟΣ naïve e\u0301 日本語のテキスト 😀\x00 no\xa0break\u2028line\x1cend <|endoftext|>",
        ),
        (1008, generate_text(1008, 60)),
        (1008, generate_text(1008, 60)),
        (1009, generate_text(1009, 60)),
        (1009, generate_text(1010, 60)),
        (None, generate_text(1011, 60)),
        (None, None),
        (-(2**62), generate_text(1012, 60)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], *additional_columns: str
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with each extra column set to its own name."""
    docs = make_df(spark, list(rows), "doc_id long, text string").repartition(3)
    return docs.select(
        "*",
        *(F.lit(name).alias(name) for name in (*EXTRA_COLUMNS, *additional_columns)),
    )


def assert_extra_columns_kept(rows: list[dict]) -> None:
    assert all(row[name] == name for row in rows for name in EXTRA_COLUMNS)


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, after checking that no column name is ambiguous."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    return df.toArrow().to_pylist()


def load_test_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    """Read a test table as a list of dicts."""
    return pq.read_table(Path(data_folder(scale)) / f"{table_name}.parquet").to_pylist()
