from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from citygrain.llm.bin_plan import plan_bins
from citygrain.llm.packing import assemble_sequences, cut_pieces, pack
from citygrain.llm.queries import PACKING_VOCABULARY, packed_pieces
from citygrain.llm.tokenizing import vocabulary_path
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    assert_contiguous,
    documents,
    expected_pieces,
    needs_vocabularies,
    make_edge_case_texts,
    generate_text,
    read_table,
    with_colliding_columns,
)
from tests.support import assert_rows, rows, table

pytestmark = needs_vocabularies


def pack_sequentially(lengths: list[int], capacity: int) -> list[list[int]]:
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_items:
        longest = large_items.pop()
        best_fit = [length for length in large_items if longest + length <= capacity][
            -1:
        ]
        bins.append([longest, *best_fit])
        for length in best_fit:
            large_items.remove(length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        candidate_bins = [
            bin_items for bin_items in bins if sum(bin_items) + length <= capacity
        ]
        if candidate_bins:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_histogram_plan_matches_sequential_packing(histogram):
    fills = plan_bins(histogram, 30)
    slots = [
        (
            fill.first_bin + bin_index,
            fill.offset + slot_index * fill.length,
            fill.length,
        )
        for fill in fills
        for bin_index in range(fill.bins)
        for slot_index in range(fill.per_bin)
    ]
    assert Counter(slot[2] for slot in slots) == histogram
    loads = [
        sum(slot[2] for slot in slots if slot[0] == bin_id)
        for bin_id in range(assert_contiguous(slots, 30))
    ]
    assert sorted(loads) == sorted(
        map(sum, pack_sequentially(list(Counter(histogram).elements()), 30))
    )


def test_plan_size_is_bounded_regardless_of_item_count():
    histogram = dict(
        enumerate(np.random.default_rng(0).integers(10**9, size=2048).tolist(), 1)
    )
    assert len(plan_bins(histogram, 2048)) < 20 * 2048


def test_packing_preserves_token_ids_of_edge_case_rows(spark):
    records = [
        *enumerate(make_edge_case_texts()),
        *[(n, generate_text(n, n % 40)) for n in range(10, 300)],
        *[(5, "again")] * 50,
    ]
    records += [(None, "no id"), (400, " a" * 63), (401, " a" * 64), (402, " a" * 127)]
    docs = with_colliding_columns(documents(spark, records))
    pieces = cut_pieces(docs, vocabulary_path(PACKING_VOCABULARY), 0, capacity=64)
    packed = pack(with_colliding_columns(pieces, "lane", "offset"), capacity=64)
    result = packed.toArrow()

    assert_colliding_columns_unchanged(result)
    assert_rows(result.select(pieces.columns), expected_pieces(records, 64))
    num_sequences = assert_contiguous(
        rows(result.select(["sequence_id", "offset", "length"])), 64
    )
    assert num_sequences == len(pack_sequentially(result["length"].to_pylist(), 64))
    sequences = dict(rows(assemble_sequences(packed).select("sequence_id", "ids")))
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in result.to_pylist()
    )


def test_pieces_with_invalid_lengths_are_unassigned(spark):
    pieces = table(
        spark,
        "doc_id long, piece int, length long",
        [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)],
    )
    placements = pack(pieces, capacity=8).select("doc_id", "sequence_id", "offset")
    assert_rows(
        placements, [(1, None, None), (2, None, None), (3, None, None), (4, 0, 0)]
    )


def test_query_packing_is_near_optimal(spark, data_dir):
    records = [
        (row["doc_id"], row["text"])
        for row in read_table(data_dir, "documents").to_pylist()
    ]
    expected = expected_pieces(records, 2048)
    result = packed_pieces(spark, data_dir).toArrow()
    pieces = result.select(["doc_id", "piece", "start", "length", "ids_crc32"])
    assert_rows(pieces, [(*piece[:4], zlib.crc32(piece[4])) for piece in expected])
    num_sequences = assert_contiguous(
        rows(result.select(["sequence_id", "offset", "length"])), 2048
    )
    assert (
        num_sequences
        <= 1.01 * math.ceil(sum(piece[3] for piece in expected) / 2048) + 1
    )
