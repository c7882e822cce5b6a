import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.decontamination import drop_contaminated, find_benchmark_matches
from starloom.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    collect_sorted,
    make_documents,
    random_words,
)
from tests.support import to_multiset, get_executed_plan, create_dataframe

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(words, items, window):
    matches = []
    for item_id, text in set(items):
        item_words = split_words(text)
        for start in range(len(words)):
            for item_start in range(len(item_words)):
                if words[start] != item_words[item_start] or (
                    start
                    and item_start
                    and words[start - 1] == item_words[item_start - 1]
                ):
                    continue
                is_equal = [
                    a == b
                    for a, b in zip(
                        words[start : start + len(item_words)], item_words[item_start:]
                    )
                ]
                if (length := [*is_equal, False].index(False)) >= min(
                    window, len(item_words)
                ):
                    matches.append((start, length, str(item_id), item_start))
    return sorted(matches)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols)).order.tolist() == expected


def test_query_matches_sql_without_shuffling_documents(spark, corpus_tables):
    result = queries.decontamination(spark, corpus_tables)
    assert_equals_sql(result, queries.BENCHMARK_OVERLAP_SQL, corpus_tables)
    assert not result.filter("contaminated").isEmpty()
    plan = get_executed_plan(result)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_benchmark_matches_agree_with_brute_force(spark, block_bytes):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, rng.randint(0, 60), 3)) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, "runs into", "the next one", "RUNS into, the-next"]
    items = [(n, " ".join(random_words(rng, rng.randint(3, 20), 3))) for n in range(12)]
    items += [
        (20, "runs into the next"),
        (21, None),
        (22, "?!"),
        (23, "École"),
        items[0],
    ]
    result = find_benchmark_matches(
        make_documents(spark, texts),
        create_dataframe(spark, ITEM_SCHEMA, items),
        5,
        2000,
        block_bytes,
    )
    for row, text in zip(collect_sorted(result), texts, strict=True):
        expected = brute_force_matches(split_words(text), items, 5)
        assert [tuple(match) for match in row.matches] == expected
        assert row.n_words == len(split_words(text))
        assert row.n_hit == len(
            {start + n for start, length, *_ in expected for n in range(length)}
        )
        assert row.longest_match == max((match[1] for match in expected), default=0)


def test_drop_contaminated_preserves_columns_and_handles_empty_inputs(spark):
    docs = make_documents(spark, ["a leak", "a leak", "clean", None], [1, 1, None, 2])
    docs = docs.withColumns({"n_hit": F.lit(9), "document": F.lit("x")})
    items = create_dataframe(spark, ITEM_SCHEMA, [(None, "leak")])
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(
        [(None, "clean", 9, "x"), (2, None, 9, "x")]
    )
    assert to_multiset(drop_contaminated(docs, items.limit(0))) == to_multiset(docs)
    assert drop_contaminated(docs.limit(0), items).count() == 0
