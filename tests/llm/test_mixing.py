from __future__ import annotations

import random
from collections import Counter

import pytest

from citygrain.llm.mixing import Mix, cyclic_weights
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    documents,
    with_colliding_columns,
)
from tests.support import assert_rows

SCHEMA = "doc_id long, text string, source string"


def allocate_by_water_filling(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, clamping targets and redistributing the excess until none exceeds its cap."""
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source, 0) > 0
    }
    while uncapped:
        remaining = budget - sum(targets[source] for source in sizes.keys() - uncapped)
        targets |= {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not capped:
            break
        targets, uncapped = targets | capped, uncapped - capped.keys()
    return targets


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["b", None, "B", "é", "a", "a", ""]
    weights = cyclic_weights(
        documents(spark, [(0, "", source) for source in sources], SCHEMA), (5, 2, 1)
    )
    assert_rows(
        weights,
        [("", 5.0), ("B", 2.0), ("a", 1.0), ("b", 5.0), ("é", 2.0), (None, 1.0)],
    )


def test_redistributes_excess_and_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    counts = {"hot": 3000, "mid": 400, None: 900, "tiny": 5, "unweighted": 10}
    texts = [
        ("w\t" * rng.randint(0, 20), source)
        for source, count in counts.items()
        for _ in range(count)
    ]
    texts += [
        (None, "blank"),
        (" \n", "blank"),
        ("no\xa0break", "mid"),
        ("w " * 3000, "unweighted"),
    ]
    records = [(doc_id, *text) for doc_id, text in enumerate(texts)] + [
        (None, "a b", "tiny")
    ] * 2
    weights = {"hot": 1, "mid": 2, None: 1, "tiny": 5, "blank": 1, "absent": 9}
    mix = Mix(weights, seed=7)
    docs = with_colliding_columns(documents(spark, records, SCHEMA))

    report = mix.report(docs).collect()
    assert len(report) == len(records)
    sizes = Counter()
    for _, text, source in records:
        sizes[source] += len((text or "").encode().split())
    targets = allocate_by_water_filling(sizes, weights, sum(sizes.values()), 3)
    assert targets["mid"] == 3 * sizes["mid"] and 1 < targets[None] / sizes[None] < 3
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(
            abs(row.repeats - target / max(sizes[source], 1)) < 1 for row in source_rows
        )

    mixed = mix.apply(docs.repartition(5)).toArrow()
    assert mixed.column_names == docs.columns
    assert_colliding_columns_unchanged(mixed)
    assert Counter(mixed["doc_id"].to_pylist()) == Counter(
        row.doc_id for row in report for _ in range(row.repeats)
    )


def test_caps_targets_at_max_epochs_for_oversized_budget(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c", "y")], SCHEMA)
    report = Mix({"x": 1, "y": 9}, budget=10, max_epochs=2).report(docs)
    assert_rows(report.select("doc_id", "target", "taken"), [(1, 4.0, 4), (2, 2.0, 2)])
