import random
from itertools import combinations

import pytest

from starloom.llm import queries, shingles
from starloom.llm.jaccard import drop_near_duplicates, similar_pairs, similarity_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    make_documents,
    random_words,
)
from tests.support import to_multiset, create_dataframe


def build_shingle_sets(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    return shingle_sets


def brute_force_clusters(texts, shingle_size, threshold_pct):
    shingle_sets = build_shingle_sets(texts, shingle_size)
    labels = list(range(len(texts)))
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        if (
            x
            and labels[a] != labels[b]
            and 100 * len(x & y) >= threshold_pct * len(x | y)
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, labels.count(label))
        for n, label in enumerate(labels)
    ]


def generate_near_duplicates(seed):
    """Generate variants of base texts (with or without the base), edit chains and low-vocabulary texts."""
    rng = random.Random(seed)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = random_words(
                rng, rng.randint(0, 1), 3
            )
        return words

    texts = []
    for min_edits in (0, 1, 2):
        base_words = random_words(rng, 120)
        texts += [
            apply_random_edits(base_words, rng.randint(min_edits, 4))
            for _ in range(120)
        ]
    texts.append(random_words(rng, 80))
    for _ in range(60):
        texts.append(apply_random_edits(texts[-1], rng.choice([1, 1, 1, 3])))
    texts += [random_words(rng, rng.randint(1, 40), 2) for _ in range(80)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_query_matches_sql(spark, corpus_tables):
    result = queries.jaccard_join(spark, corpus_tables)
    assert_equals_sql(result, queries.SIMILARITY_CLASSES_SQL, corpus_tables)


@pytest.mark.parametrize("words, percent, fragments", [(3, 90, 8), (5, 80, 3)])
def test_clusters_match_brute_force(spark, words, percent, fragments):
    texts = (
        generate_near_duplicates(seed=words)
        + EDGE_CASE_TEXTS * 2
        + ["A b", "a\tB", "É b", "é b"]
    )
    result = similarity_classes(
        make_documents(spark, texts), words, percent, fragments, 50_000
    )
    assert to_multiset(result) == to_multiset(
        brute_force_clusters(texts, words, percent)
    )


def test_pairs_and_membership_match_brute_force(spark):
    texts = generate_near_duplicates(seed=1) + EDGE_CASE_TEXTS * 2
    shingle_sets = build_shingle_sets(texts, 5)
    canonical_ids = [
        shingle_sets.index(s) if s else n for n, s in enumerate(shingle_sets)
    ]
    distinct = [
        (n, s) for n, s in enumerate(shingle_sets) if s and canonical_ids[n] == n
    ]
    pairs, membership = similar_pairs(make_documents(spark, texts))
    assert to_multiset(membership) == to_multiset(enumerate(canonical_ids))
    assert to_multiset(pairs) == to_multiset(
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(distinct, 2)
        if 100 * len(x & y) >= 80 * len(x | y)
    )


def test_heavily_duplicated_row_does_not_skew_blocks(spark, as_if_large, monkeypatch):
    rank_in_blocks = shingles._rank_in_blocks
    input_counts = []

    def rank_in_blocks_spy(texts, *args):
        input_counts.append(texts.count())
        return rank_in_blocks(texts, *args)

    monkeypatch.setattr(shingles, "_rank_in_blocks", rank_in_blocks_spy)
    texts = [f"text {n}" for n in range(100)] + ["text 7"] * 50 + ["alone"] * 3
    docs = make_documents(spark, texts, [*range(100), *[None] * 53])
    singletons = [(n, 1, n, 1) for n in range(100) if n != 7]
    assert to_multiset(similarity_classes(docs, block_bytes=1000)) == to_multiset(
        [
            *singletons,
            (7, 1, 7, 51),
            *[(None, 1, 7, 51)] * 50,
            *[(None, 1, None, 3)] * 3,
        ]
    )
    assert input_counts == [104]


def test_block_size_and_count_stay_within_task_limits():
    assert [shingles.block_count(size) for size in (1, 1 << 30, 1 << 40)] == [
        1,
        1 << 9,
        1 << 19,
    ]
    assert shingles.block_count(100 * 10**12) == 5_000_000


def test_similarity_threshold_is_inclusive(spark, as_if_large):
    text_specs = zip("aabb", (9, 10, 8, 9))
    texts = [
        " ".join(f"{prefix}{n}" for n in range(count)) for prefix, count in text_specs
    ]
    result = similarity_classes(make_documents(spark, texts), words=1, percent=90)
    assert to_multiset(result) == to_multiset(
        [(0, 9, 0, 2), (1, 10, 0, 2), (2, 8, 2, 1), (3, 9, 3, 1)]
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "one"),
        (7, "ONE"),
        (7, "two"),
        (7, "two"),
        (9, "two"),
        (None, "three"),
    ]
    rows += [(None, "three"), (3, None), (4, None), (1, "four"), (7, "four")]
    schema = "doc_id long, text string, document int, component_id int"
    deduplicated = drop_near_duplicates(
        create_dataframe(spark, schema, [(*row, 5, 6) for row in rows])
    )
    expected = [
        (7, "ONE"),
        (7, "two"),
        (None, "three"),
        (3, None),
        (4, None),
        (1, "four"),
    ]
    assert to_multiset(deduplicated) == to_multiset((*row, 5, 6) for row in expected)


def test_empty_input_returns_no_clusters_or_pairs(spark):
    assert similarity_classes(make_documents(spark, [])).count() == 0
    assert [df.count() for df in similar_pairs(make_documents(spark, []))] == [0, 0]
