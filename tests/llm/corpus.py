"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import assert_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "kept",
    "size",
    "hash",
    "bucket",
    "record",
    "key",
    "row",
    "words",
    "_salt",
    "text_hash",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int = 120, letters: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate text made of random words, 12 per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, num_words, 12)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples.

    Adds `CONFLICTING_COLUMNS` to expose column name collisions.
    """
    padded_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    docs = spark.createDataFrame(
        [(*row, row[1] and len(row[1]) or 0) for row in padded_rows], SCHEMA
    )
    return docs.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def assert_query_matches(
    result: DataFrame, data_dir: str, table: str, sql: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())
