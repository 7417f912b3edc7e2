"""Test search and clustering operators against brute force, on data with dense clusters, duplicates and outliers."""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np
import pytest

from citygrain.analysis.proximity import link_listings, poi_fuzzy_link
from citygrain.operators.clusters import single_linkage_clusters, dbscan_clusters
from citygrain.operators.components import connected_components
from citygrain.operators.similar_text import candidate_pairs, fuzzy_join_texts
from citygrain.operators.spatial_search import (
    find_min_target_within,
    find_nearest_segment,
)
from citygrain.plans.places import filter_city_listings, load_places, project
from citygrain.sources.places import load_later_listings
from tests.support import assert_rows, moved_rows, rows, table


def generate_points(seed: int, count: int = 240) -> np.ndarray:
    rng = np.random.default_rng(seed)
    uniform = rng.uniform(-100, 100, (count, 2))
    hotspot = rng.normal(30, 0.5, (count // 2, 2))
    lattice = rng.integers(-4, 4, (count // 4, 2)) * 10.0
    return rng.permutation(
        np.vstack(
            [uniform, hotspot, lattice, np.full((count // 4, 2), -7.5), [[5000, -9000]]]
        )
    )


def pairwise_distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.linalg.norm(one[:, None] - other, axis=2)


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        updated := np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        ),
        labels,
    ):
        labels = updated
    return labels


@cache
def edit_distance(one: str, other: str) -> int:
    previous = list(range(len(other) + 1))
    for position, char in enumerate(one, 1):
        current = [position]
        for other_char, (diagonal, above) in zip(other, pairwise(previous)):
            current.append(
                min(diagonal + (char != other_char), above + 1, current[-1] + 1)
            )
        previous = current
    return previous[-1]


def make_points_df(spark, positions: np.ndarray, id_column: str = "point_id"):
    records = [(i, i % 2, x, y) for i, (x, y) in enumerate(positions)]
    return table(spark, f"{id_column} long, kind int, x double, y double", records)


@pytest.mark.parametrize(("length", "leaf_size"), [(0, 4), (20, 8), (20, 1000)])
def test_nearest_segment_matches_brute_force(spark, length, leaf_size):
    points = generate_points(1) * 1.5
    starts = generate_points(2)
    vectors = np.random.default_rng(3).uniform(-length, length, starts.shape)
    offsets = points[:, None] - starts
    fractions = np.clip(
        (offsets * vectors).sum(axis=2) / np.maximum((vectors**2).sum(axis=1), 1e-300),
        0,
        1,
    )
    distances = np.linalg.norm(offsets - fractions[..., None] * vectors, axis=2)
    expected = [
        (i, int(np.argmax(row <= row.min() + 1e-6)), row.min())
        for i, row in enumerate(distances)
    ]

    records = [
        (i, *start, *(start + vector))
        for i, (start, vector) in enumerate(zip(starts, vectors))
    ]
    segments = table(
        spark, "target_id long, x1 double, y1 double, x2 double, y2 double", records
    )
    assert_rows(
        find_nearest_segment(make_points_df(spark, points), segments, 1e-6, leaf_size),
        expected,
    )


@pytest.mark.parametrize(
    ("segments", "expected"), [([], (0, None, None)), ([(9, 3, 4, 3, 4)], (0, 9, 5.0))]
)
def test_nearest_segment_with_zero_or_one_target(spark, segments, expected):
    targets = table(
        spark, "target_id long, x1 double, y1 double, x2 double, y2 double", segments
    )
    assert_rows(
        find_nearest_segment(make_points_df(spark, np.zeros((1, 2))), targets, 1e-6),
        [expected],
    )


@pytest.mark.parametrize("leaf_size", [1, 1000])
def test_nearest_segment_handles_nulls_duplicates_and_near_ties(spark, leaf_size):
    sites = [
        (1, None, 0.0),
        (2, -5.0000005, 0.0),
        (3, 3.0, 4.0),
        (4, 3.0, 4.5),
        (5, 3.0, 4.0),
        (6, 900.0, 900.0),
    ]
    records = [(target_id, x, y, x, y) for target_id, x, y in sites]
    segments = table(
        spark, "target_id long, x1 double, y1 double, x2 double, y2 double", records * 2
    )
    points = [
        (1, 0.0, 0.0),
        (2, None, 0.0),
        (3, 3.0, 4.0),
        (3, 900.0, 5000.0),
        (None, 3.0, 5.0),
    ]
    points = table(spark, "point_id long, x double, y double", points * 2)
    expected = [(1, 2, 5.0), (3, 3, 0.0), (3, 6, 4100.0), (None, 4, 0.5)]
    assert_rows(find_nearest_segment(points, segments, 1e-6, leaf_size), expected * 2)
    assert_rows(find_nearest_segment(points.limit(0), segments, 1e-6, leaf_size), [])


@pytest.fixture
def tiny_broadcasts(spark):
    """Lower the broadcast threshold so Spark shuffles a few thousand targets as it would millions."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_nearest_segment_bounds_shuffle_and_writes_with_dense_targets(
    spark, tiny_broadcasts
):
    rng = np.random.default_rng(14)
    # The outlier expands the grid extent, so the other targets only separate at levels too fine to broadcast.
    points = rng.uniform(0, 100, (3000, 2))
    sites = np.vstack([rng.uniform(0, 100, (3000, 2)), [[25000, 25000]]])
    records = [(i, *site, *site) for i, site in enumerate(sites)]
    segments = table(
        spark, "target_id long, x1 double, y1 double, x2 double, y2 double", records
    )
    with moved_rows(spark) as metrics:
        actual = find_nearest_segment(
            make_points_df(spark, points), segments, 1e-6
        ).toArrow()
    assert_rows(
        actual,
        [
            (i, int(row.argmin()), row.min())
            for i, row in enumerate(pairwise_distances(points, sites))
        ],
    )
    assert metrics["shuffled"] + metrics["wrote"] < 25 * len(points)


@pytest.mark.parametrize("leaf_size", [3, 1000])
def test_min_target_within_radius_matches_brute_force(spark, leaf_size):
    points = generate_points(4)
    targets = generate_points(5)
    is_match = (pairwise_distances(points, targets) <= 10) & (
        np.add.outer(range(len(points)), range(len(targets))) % 2 == 0
    )
    actual = find_min_target_within(
        make_points_df(spark, points),
        make_points_df(spark, targets, "target_id"),
        10.0,
        ["kind"],
        leaf_size,
    )
    expected = [(i, int(row.argmax())) for i, row in enumerate(is_match) if row.any()]
    assert_rows(actual.select("point_id", "target_id"), expected)


@pytest.mark.parametrize("leaf_size", [1, 1000])
def test_min_target_handles_nulls_and_duplicates(spark, leaf_size):
    points = [
        (1, 7, 0.0, 0.0),
        (2, None, 0.0, 0.0),
        (3, 7, None, 0.0),
        (4, 7, 50.0, 0.0),
        (5, 8, 0.0, 0.0),
    ]
    targets = [
        (1, None, 0.0, 0.0),
        (2, 7, 0.0, None),
        (3, 7, 6.0, 8.0),
        (4, 7, 1.0, 1.0),
        (5, 7, 6.0, 8.0),
    ]
    points = table(spark, "point_id long, kind int, x double, y double", points * 2)
    targets = table(spark, "target_id long, kind long, x double, y double", targets * 2)
    assert_rows(
        find_min_target_within(points, targets, 10.0, ["kind"], leaf_size),
        [(1, 7, 0.0, 0.0, 3)],
    )


def test_single_hotspot_does_not_refine_grid_for_all_points(spark):
    rng = np.random.default_rng(13)
    positions = np.vstack(
        [rng.uniform(0, 10**5, (2000, 2)), rng.uniform(0, 1, (100, 2))]
    )
    with moved_rows(spark) as metrics:
        actual = find_min_target_within(
            make_points_df(spark, positions),
            make_points_df(spark, positions, "target_id"),
            10.0,
        ).collect()
    assert len(actual) == len(positions)
    assert metrics["shuffled"] < 8 * len(positions)


def test_connected_components_of_chain_star_and_isolated_pairs(spark):
    nodes = np.random.default_rng(6).permutation(1200).tolist()
    chain = nodes[:600]
    star = nodes[600:1100]
    pairs = list(zip(nodes[1100::2], nodes[1101::2]))
    edges = [*pairwise(chain), *[(star[0], leaf) for leaf in star], *pairs, *pairs]
    expected = [
        (node, min(component))
        for component in (chain, star, *pairs)
        for node in component
    ]
    assert_rows(connected_components(table(spark, "a long, b long", edges)), expected)


def test_single_linkage_clusters_match_brute_force(spark):
    points = generate_points(7, 600)
    same_kind = np.add.outer(range(len(points)), range(len(points))) % 2 == 0
    expected = label_connected_components(
        (pairwise_distances(points, points) <= 10) & same_kind
    )
    assert_rows(
        single_linkage_clusters(make_points_df(spark, points), 10.0, ["kind"]),
        enumerate(expected.tolist()),
    )


def test_dbscan_clusters_match_brute_force(spark):
    points = generate_points(8, 400)
    adjacency = pairwise_distances(points, points) <= 10
    is_core = adjacency.sum(axis=1) >= 4
    labels = label_connected_components(adjacency & np.outer(is_core, is_core))
    roles = np.select(
        [is_core, (adjacency & is_core).any(axis=1)], ["core", "border"], "noise"
    ).tolist()
    clusters = [
        min(labels[core_neighbors].tolist(), default=None)
        for core_neighbors in adjacency & is_core
    ]
    expected = zip(range(len(points)), clusters, roles)
    assert len(set(roles)) == 3
    assert_rows(dbscan_clusters(make_points_df(spark, points), 10.0, 4), expected)


@pytest.mark.parametrize("end_chars", [3, 32])
def test_fuzzy_join_matches_brute_force(spark, end_chars):
    rng = np.random.default_rng(9)
    alphabet = list("ab cdé青\N{TICKET}")

    def add_typos(text: str) -> str:
        for _ in range(rng.integers(4)):
            index = rng.integers(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.integers(2) :]
            )
        return text

    # Synthetic strings, plus copies with up to three deliberate typos.
    texts = {
        "".join(rng.choice(alphabet, length))
        for length in [*rng.integers(0, 16, 150), 400]
    }
    right = {*[(1, text) for text in texts], (2, "abc")}
    left = {
        *[(1, add_typos(text)) for text in sorted(texts) for _ in range(2)],
        (2, "abd"),
        (3, "abc"),
    }
    expected = [
        (block, text, other_text, edit_distance(text, other_text))
        for block, text in left
        for other_block, other_text in right
        if block == other_block
        and abs(len(text) - len(other_text)) <= 2
        and edit_distance(text, other_text) <= 2
    ]
    input_dfs = [table(spark, "block int, text string", side) for side in (left, right)]
    assert_rows(fuzzy_join_texts(*input_dfs, ["block"], end_chars), expected)
    assert_rows(
        fuzzy_join_texts(*input_dfs, ["block"], end_chars, block_size=10), expected
    )


@pytest.mark.parametrize("count", [500, 2000])
def test_candidate_pairs_stay_linear_with_common_prefix(spark, count):
    suffixes = np.random.default_rng(10).integers(10**9, size=count)
    names = table(
        spark,
        "block int, text string",
        [(1, f"bike dock {suffix:09d}") for suffix in suffixes],
    )
    assert count <= candidate_pairs(names, names, ["block"]).count() < 1.5 * count


@pytest.mark.parametrize(
    ("end_chars", "bucket_size", "block_size"),
    [(3, 0, 0), (32, 0, 0), (32, 100, 0), (32, 10**6, 0), (32, 0, 10**6)],
)
def test_fuzzy_join_finds_all_two_edit_matches_at_any_bucket_size(
    spark, end_chars, bucket_size, block_size
):
    def expand_edits(texts: set[str]) -> set[str]:
        splits = [
            (text[:i], text[i + deleted :])
            for text in texts
            for i in range(len(text) + 1)
            for deleted in (0, 1)
        ]
        return {
            prefix + inserted + suffix
            for prefix, suffix in splits
            for inserted in ("", "ü")
        }

    # Synthetic strings with no repeated characters, plus copies with every combination of up to two typos.
    right = {"abé青\N{TICKET} cdefg"[:length] for length in range(12)}
    left = expand_edits(expand_edits(right))
    pairs = [
        (1, text, other_text, edit_distance(text, other_text))
        for text in left
        for other_text in right
    ]
    records = [
        [(1, text) for text in side] * 2 + [(1, None), (None, "ab")]
        for side in (left, right)
    ]
    input_dfs = [table(spark, "block int, text string", side) for side in records]
    actual = fuzzy_join_texts(*input_dfs, ["block"], end_chars, bucket_size, block_size)
    assert_rows(actual, [pair for pair in pairs if pair[-1] <= 2])


def test_fuzzy_join_cost_per_name_stays_bounded_as_blocks_grow(spark):
    rng = np.random.default_rng(11)

    def measure_cost_per_name(count: int) -> float:
        # Synthetic names, distributed over the same 100 blocks regardless of input size.
        names = [
            "".join(rng.choice(list("abcdefghij"), length))
            for length in rng.integers(12, 36, count)
        ]
        records = list(zip(rng.integers(100, size=count).tolist(), names))
        input_dfs = [
            table(spark, "block int, text string", records[side::2]) for side in (0, 1)
        ]
        with moved_rows(spark) as metrics:
            fuzzy_join_texts(*input_dfs, ["block"]).collect()
        return (metrics["shuffled"] + metrics["wrote"]) / count

    sparse_cost = measure_cost_per_name(400)
    dense_cost = measure_cost_per_name(4000)
    assert dense_cost < 1.1 * sparse_cost
    assert dense_cost < 20


def test_fuzzy_join_shuffles_small_blocks_once(spark):
    rng = np.random.default_rng(12)
    # Synthetic names, 40 per block.
    records = [
        (i // 40, "".join(rng.choice(list("abcdefghij"), 20))) for i in range(4000)
    ]
    input_dfs = [
        table(spark, "block int, text string", records[side::2]) for side in (0, 1)
    ]
    with moved_rows(spark) as metrics:
        fuzzy_join_texts(*input_dfs, ["block"]).collect()
    assert metrics["shuffled"] < 1.5 * len(records)


def test_link_listings_handles_nulls_and_duplicates(spark):
    schema = "row_no long, feature_name_norm string, latitude double, longitude double"
    origin = (40.75, -73.98)
    nearby = (40.7501, -73.98)
    distant = (40.76, -73.98)
    # Synthetic places, plus corresponding listings with deliberate typos.
    places = [
        (1, "old mill", *distant),
        (2, "old hill", *origin),
        (3, "old mill", *nearby),
        (4, "", *origin),
    ]
    places += [(5, None, *origin), (6, "a", *origin), (7, "old mill", None, None)]
    listings = [
        (1, "old mill", *origin),
        (2, "od mil", *origin),
        (3, "", *origin),
        (4, None, *origin),
        (5, "bc", *origin),
    ]
    listings += [
        (6, "old mill", None, None),
        (7, "old pill", *origin),
        (7, "new pier", *distant),
    ]
    links = [
        (1, 3, 0),
        (2, 3, 2),
        (3, None, None),
        (4, None, None),
        (5, 6, 2),
        (6, None, None),
        (7, 2, 1),
        (7, 2, 1),
    ]
    assert_rows(
        link_listings(
            table(spark, schema, listings * 2), table(spark, schema, places * 2)
        ),
        links * 2,
    )
    assert_rows(
        link_listings(table(spark, schema, listings[:1]), table(spark, schema, [])),
        [(1, None, None)],
    )
    assert_rows(
        link_listings(table(spark, schema, []), table(spark, schema, places)), []
    )


def test_poi_fuzzy_link_matches_brute_force_on_later_export(spark, tables):
    listings, places = (
        rows(project(df).select("row_no", "feature_name_norm", "x", "y"))
        for df in (
            filter_city_listings(load_later_listings(spark, tables)),
            load_places(spark, tables),
        )
    )
    positions = np.array([place[2:] for place in places])
    expected = []
    for row_no, name, *position in listings:
        nearby = [
            places[i]
            for i in np.flatnonzero(np.linalg.norm(positions - position, axis=1) <= 100)
        ]
        candidates = [
            (edit_distance(name, place_name), place_id)
            for place_id, place_name, *_ in nearby
            if name and place_name
        ]
        edits, place_id = min(
            (candidate for candidate in candidates if candidate[0] <= 2),
            default=(None, None),
        )
        expected.append((row_no, place_id, edits))
    assert_rows(poi_fuzzy_link(spark, tables), expected)
