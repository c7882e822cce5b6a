import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.bins import best_fit_decreasing
from starloom.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    reduce_by_dominance,
)
from starloom.llm.tokens import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_parquet_rows
from tests.llm.test_tokens import encode_with_reference
from tests.support import to_multiset, create_dataframe


def expected_pieces(doc_ids, texts, capacity):
    for doc_id, token_ids in zip(doc_ids, encode_with_reference(texts)):
        token_ids = np.array([*token_ids, 2], "<u4")
        end_offsets = range(
            (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
        )
        for piece_idx, end in enumerate(end_offsets):
            start = max(end - capacity, 0)
            yield doc_id, piece_idx, start, end - start, token_ids[start:end].tobytes()


def sequence_lengths(rows):
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


def optimal_bin_count(sizes, capacity):
    states = {()}
    for size in sizes:
        candidate_states = {
            (*state[:i], load + size, *state[i + 1 :])
            for state in states
            for i, load in enumerate([*state, 0])
        }
        states = {
            tuple(sorted(state)) for state in candidate_states if max(state) <= capacity
        }
    return min(map(len, states))


def test_batched_best_fit_matches_item_by_item_packing():
    rng = random.Random(0)
    for _ in range(200):
        sizes = rng.choices(rng.sample(range(1, 41), 6), k=rng.randint(0, 80))
        expected_loads = []
        for size in sorted(sizes, reverse=True):
            best_fit_load = max(
                (load for load in expected_loads if load + size <= 40), default=0
            )
            if best_fit_load:
                expected_loads.remove(best_fit_load)
            expected_loads.append(best_fit_load + size)
        actual_loads = Counter()
        for fill in best_fit_decreasing(Counter(sizes), 40):
            for bin_id in range(fill.first, fill.first + fill.bins):
                assert actual_loads[bin_id] == fill.offset
                actual_loads[bin_id] += fill.each * fill.size
        assert sorted(actual_loads.values()) == sorted(expected_loads)


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, seen_item_counts = random.Random(0), set()
    for _ in range(1500):
        sizes = rng.choices(range(rng.choice([1, 6, 8]), rng.choice([14, 20, 31])), k=8)
        fixed_bins, remaining = reduce_by_dominance(Counter(sizes), 30)
        bins = [items for items, count in fixed_bins for _ in range(count)]
        assert all(sum(items) <= 30 for items in bins)
        assert sum(map(Counter, bins), remaining) == Counter(sizes)
        assert len(bins) + optimal_bin_count(
            remaining.elements(), 30
        ) == optimal_bin_count(sizes, 30)
        seen_item_counts.update(map(len, bins))
    assert seen_item_counts == {1, 2, 3}


def test_packing_query_matches_expected_pieces_with_minimal_padding(
    spark, corpus_tables
):
    texts = {row["doc_id"]: row["text"] for row in read_parquet_rows(corpus_tables)}
    rows = queries.best_fit_packing(spark, corpus_tables).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_pieces(texts, texts.values(), 1024)
    )
    lengths = sequence_lengths(rows)
    assert max(lengths) <= 1024 and len(lengths) <= 1.005 * sum(lengths) / 1024 + 1


def test_edge_case_documents_round_trip_through_packed_sequences(spark, either_size):
    texts = EDGE_CASE_TEXTS * 2
    doc_ids = [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    pieces_df = split_into_pieces(
        make_documents(spark, texts, doc_ids), vocabulary_path(), 64
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"offset": F.lit("old"), "piece_row": F.lit(1)}), 64
    )
    rows = packed_df.collect()
    assert max(sequence_lengths(rows)) == 64 and {row.piece_row for row in rows} == {1}
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert to_multiset(
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in rows
    ) == to_multiset(expected_pieces(doc_ids, texts, 64))


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(
            split_into_pieces(make_documents(spark, []), vocabulary_path())
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            create_dataframe(spark, "doc_id long, piece int, length long", [(1, 0, 9)]),
            8,
        )
