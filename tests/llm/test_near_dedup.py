from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from citygrain.llm.darts import signatures
from citygrain.llm.near_dedup import NearDuplicates
from citygrain.llm.near_links import Linker
from citygrain.llm.queries import near_duplicate_classes
from citygrain.llm.shingles import WeightedSets, weighted_jaccard_matrix
from citygrain.runtime import materialize
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    documents,
    make_near_duplicate,
    make_edge_case_texts,
    generate_text,
    read_table,
    with_colliding_columns,
)
from tests.support import assert_rows, table


def shingles(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def jaccard(left: Counter, right: Counter) -> float:
    return sum((left & right).values()) / sum((left | right).values())


def brute_force(records: list[tuple]) -> list[tuple]:
    """Cluster near duplicates by comparing all pairs of similarly sized texts that share a shingle."""
    multisets = {doc_id: shingles(text) for doc_id, text in records}
    inverted_index = defaultdict(list)
    sizes = {doc_id: doc_shingles.total() for doc_id, doc_shingles in multisets.items()}
    for doc_id, doc_shingles in multisets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in multisets}
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if (
            b not in clusters[a]
            and 0.79 < sizes[a] / sizes[b] < 1.26
            and jaccard(multisets[a], multisets[b]) >= 0.8
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    ]


@pytest.mark.parametrize("scale", [0.01, 1, 500])
def test_signature_match_rate_approximates_weighted_jaccard(scale):
    weights = np.random.default_rng(0).exponential(scale, (2, 60))
    weights[1, :30] = weights[0, :30]
    elements = np.tile(np.arange(60, dtype=np.uint64), 2)
    left, empty, right = signatures(
        WeightedSets(3, np.repeat([0, 2], 60), elements, weights.ravel()), 4000
    )
    assert np.isfinite(left).all() and np.isinf(empty).all()
    assert np.mean(left == right) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_weighted_jaccard_matrix_is_exact():
    rng, text = random.Random(0), generate_text(0, 80)
    texts = [
        text,
        text.upper(),
        f"{text}\n{text}",
        "a b",
        "a b c",
        "x " * 9,
        "x " * 30,
        "abcdefgh1",
        "abcdefgh2",
    ]
    texts += [make_near_duplicate(text, num_edits, rng) for num_edits in range(1, 9)]
    expected = [
        [jaccard(shingles(left), shingles(right)) for right in texts] for left in texts
    ]
    np.testing.assert_allclose(weighted_jaccard_matrix(pa.array(texts), 5), expected)


def test_splitting_neighborhoods_into_blocks_preserves_links(spark):
    rng = random.Random(1)
    original = generate_text(0, 150)
    passage = generate_text(1, 100)
    variants = [
        make_near_duplicate(original, rng.randint(1, 7), rng) for _ in range(60)
    ]
    texts = [
        *[original] * 50,
        *variants,
        *[make_near_duplicate(text, 3, rng) for text in variants],
        generate_text(2, 150),
    ]
    for _ in range(20):
        texts.append(make_near_duplicate(texts[-1], 2, rng))
    texts += [f"{passage} {generate_text(seed, 30)}" for seed in range(10, 40)]
    records = list(enumerate(rng.sample(texts, len(texts))))
    assert_rows(
        NearDuplicates(block_texts=8).classes(documents(spark, records)),
        brute_force(records),
    )


def test_prunes_candidates_that_only_share_a_passage(spark):
    passage = generate_text(0, 100)
    texts = [f"{passage} {generate_text(seed, 15)}" for seed in range(1, 30)]
    texts += [f"{texts[0]} more", f"{texts[1]} more"]
    labels = [*range(29), 0, 30]
    members = [
        (0, node, shingles(text).total(), labels[node])
        for node, text in enumerate(texts)
    ]
    linker = Linker(
        table(spark, "node long, text string", enumerate(texts)),
        materialize,
        0.8,
        5,
        8,
        1 << 19,
    )
    candidates = linker.promising(
        table(spark, "anchor long, node long, size long, label long", members)
    )
    assert_rows(candidates.select("node"), [(1,), (30,)])


def test_keeps_exactly_one_row_per_cluster(spark):
    *short_texts, long_text = make_edge_case_texts()
    expected = [
        (0, None),
        *enumerate(short_texts[3:], 3),
        (8, long_text),
        (9, "twice"),
        (9, "same id"),
        (None, "no id"),
    ]
    duplicates = [
        (1, ""),
        (2, " \n\t "),
        (10, make_near_duplicate(long_text, 50, random.Random(0))),
        (9, "twice"),
        (None, " X "),
    ]
    docs = with_colliding_columns(
        documents(spark, duplicates + expected), "digest", "anchor", "stays"
    )
    result = NearDuplicates().drop(docs).toArrow()
    assert result.column_names == docs.columns
    assert_colliding_columns_unchanged(result)
    assert_rows(result.select(["doc_id", "text"]), expected)


def test_query_matches_brute_force(spark, data_dir):
    records = [
        (row["doc_id"], row["text"])
        for row in read_table(data_dir, "documents").to_pylist()
    ]
    assert_rows(
        near_duplicate_classes(spark, data_dir),
        [(*row, row[0] == row[1]) for row in brute_force(records)],
    )
