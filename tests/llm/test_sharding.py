import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_parquet_rows
from tests.support import to_multiset, create_dataframe


def shard_sizes(rows, get_group_key):
    """Return each shard's total size, asserting that slots are contiguous and no group is split."""
    rows_by_shard = defaultdict(list)
    shard_by_group = {}
    for row in rows:
        rows_by_shard[row.shard].append(row)
        assert shard_by_group.setdefault(get_group_key(row), row.shard) == row.shard
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [
        sum(row.size or 0 for row in rows_by_shard[shard_id])
        for shard_id in range(len(rows_by_shard))
    ]


def test_sharding_query_produces_balanced_shards(spark, corpus_tables):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_parquet_rows(corpus_tables)
    }
    rows = queries.sharding(spark, corpus_tables).collect()
    assert to_multiset((*row[:4], row.grown_shard) for row in rows) == to_multiset(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    sizes = shard_sizes(rows, lambda row: texts[row.doc_id])
    assert len(sizes) == 24 and max(sizes) < 1.005 * min(sizes)


def test_fixed_capacity_packs_shards_tightly(spark):
    rows = [
        *zip("abcdefg", (7, 6, 5, 5, 4, 3, 25)),
        (None, 5),
        (None, 5),
        ("a", None),
        ("z", 0),
    ]
    df = create_dataframe(spark, "name string, size int", rows)
    sharded_df = assign_shards(df, "name", "size", capacity=10, order="name")
    assert shard_sizes(sharded_df.collect(), lambda row: row.name) == [
        25,
        10,
        10,
        10,
        10,
    ]


def test_skewed_group_leaves_other_shards_balanced(spark, either_size):
    docs_df = make_documents(spark, ["copy"] * 50 + [f"{n:04}" for n in range(101)])
    sharded_df = assign_shards(
        docs_df.withColumn("size", record_size("text")), "text", "size", shards=6
    )
    sizes = shard_sizes(sharded_df.collect(), lambda row: row.text)
    assert sorted(size // 12 for size in sizes) == [20, 20, 20, 20, 21, 50]


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    docs_df = make_documents(
        spark, EDGE_CASE_TEXTS * 2, [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    )
    docs_df = docs_df.withColumns(
        {"size": record_size("text"), "weight": F.lit(1), "part": F.lit(2)}
    )
    sharded_df = assign_shards(
        docs_df.withColumn("slot", F.lit("old")), "text", "size", shards=4
    )
    assert len(shard_sizes(sharded_df.collect(), lambda row: row.text)) == 4
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(docs_df.columns)
    ) == to_multiset(docs_df)
    assert assign_shards(docs_df.limit(0), "text", "size", shards=4).count() == 0
    with pytest.raises(ValueError):
        assign_shards(docs_df, "text", "size")
