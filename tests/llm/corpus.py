"""Synthetic test documents and helpers for reading the sample tables."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import to_multiset, create_dataframe

# Synthetic edge cases: null/empty, unusual whitespace, non-Latin scripts, special tokens, long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "123 456 !!!",
    "Tab\tand  spaces \r\nand\x0bmore\x0c here ",
    "no break  em 　 wide \u0085 next  line",
    "ÉCOLE école Straße İstanbul ΟΔΟΣ 你好，世界 🙂 🙂",
    "a  <|endoftext|> b\n <|endoftext|>\n\nc <s> ▁ ▁x it's we 'll",
    "zero\x00byte",
    "y" * 30_000,
    "again and " * 60_000,
]


def make_documents(spark, texts, ids=None) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    return create_dataframe(spark, "doc_id long, text string", zip(ids, texts))


def random_words(rng: random.Random, count: int, vocab_size: int = 2000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])


def read_parquet_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_equals_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    db = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        db.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    expected = db.sql(sql)
    assert result.columns == expected.columns
    assert to_multiset(result) == to_multiset(expected.fetchall())
