from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from citygrain.llm.quality import Ftrl, fit_quality, hashed_grams
from citygrain.llm.queries import quality_scores
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    documents,
    make_edge_case_texts,
    generate_text,
    read_table,
    with_colliding_columns,
)
from tests.support import assert_rows, table

LABEL_SCHEMA = "doc_id long, quality int"


def example(number: int) -> tuple[str, int]:
    """Return a synthetic text and its quality label. Two out of every three texts are deliberately corrupted."""
    words = generate_text(number, 40).split()
    repeated_words = [word for word in words[:4] for _ in range(10)]
    return [
        (" ".join(words), 1),
        ("$$$ ".join(words), 0),
        (" ".join(repeated_words), 0),
    ][number % 3]


def test_features_are_per_document_unigrams_and_bigrams():
    (single,), (batched,) = hashed_grams(pa.array(["a b, a"])), hashed_grams(
        pa.array(["x a", None, "a\tb,  a", "a"])
    )
    assert sorted(single.values**2 * 7) == pytest.approx([1, 1, 1, 1, 1, 2])
    assert batched.features[batched.rows == 2].tolist() == single.features.tolist()
    assert np.bincount(batched.rows).tolist() == [3, 0, 6, 1]


def test_ftrl_weights_minimize_regularized_cumulative_loss():
    optimizer = Ftrl(alpha=0.5, beta=1.0, l1=0.3, l2=0.1)
    rng = np.random.default_rng(0)
    z, n, history = np.zeros(4), np.zeros(4), []
    for _ in range(30):
        values, weights, prev_sqrt_n = (
            rng.normal(size=4) * [1, 1, 1, 0.01],
            optimizer.weights(z, n),
            np.sqrt(n),
        )
        label = int(values[0] > values[1])
        optimizer.learn(z, n, np.arange(4), values, label)
        gradient = (1 / (1 + math.exp(-weights @ values)) - label) * values
        history.append(
            (gradient, (np.sqrt(n) - prev_sqrt_n) / optimizer.alpha, weights)
        )

    grid = np.linspace(-3, 3, 6001)[:, None]
    objective = sum(
        gradient * grid + sigma / 2 * (grid - weights) ** 2
        for gradient, sigma, weights in history
    )
    objective += (
        optimizer.l1 * np.abs(grid)
        + (optimizer.l2 + optimizer.beta / optimizer.alpha) / 2 * grid**2
    )
    np.testing.assert_allclose(
        optimizer.weights(z, n), grid[objective.argmin(axis=0), 0], atol=1e-3
    )
    assert optimizer.weights(z, n)[3] == 0


def test_scores_unseen_and_edge_case_texts(spark):
    texts = [(doc_id, example(doc_id)[0]) for doc_id in range(150)] + [
        (0, example(0)[0]),
        (150, None),
        (None, "x"),
    ]
    labels = [(doc_id, example(doc_id)[1]) for doc_id in range(150)] + [
        (150, 0),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    model = fit_quality(
        with_colliding_columns(documents(spark, texts), "quality"),
        table(spark, LABEL_SCHEMA, labels),
    )
    refit_model = fit_quality(
        documents(spark, texts[::-1]).repartition(3),
        table(spark, LABEL_SCHEMA, labels[::-1]),
    )
    np.testing.assert_array_equal(model.weights, refit_model.weights)

    unseen = [(label, text) for text, label in map(example, range(200, 230))]
    docs_df = with_colliding_columns(
        documents(
            spark,
            [*unseen, *unseen, *[(None, text) for text in make_edge_case_texts()]],
        ),
        "score",
    )
    scored = model.score(docs_df).toArrow()
    assert len(scored) == 68
    assert_colliding_columns_unchanged(scored)
    for row in scored.to_pylist():
        assert 0 <= row["score"] <= 1 and row["doc_id"] in (None, row["score"] >= 0.7)
        if not (row["text"] or "").strip():
            assert row["score"] == pytest.approx(1 / (1 + math.exp(-model.weights[-1])))


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_quality(documents(spark, []), table(spark, LABEL_SCHEMA, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert_rows(
        model.score(documents(spark, [(1, "word"), (2, None)])),
        [(1, "word", 0.5), (2, None, 0.5)],
    )


def test_held_out_accuracy_on_both_classes(spark, data_dir):
    predictions = (
        quality_scores(spark, data_dir)
        .toPandas()
        .merge(read_table(data_dir, "labels").to_pandas())
    )
    held_out = predictions[predictions.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
