"""Score text quality by logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

FTRL is an online algorithm, so training is parallelized by sharding the examples. A task trains on each shard
sequentially, and the shard states are averaged between epochs (McDonald, Hall and Mann, 2010).
L1 regularization keeps most weights at zero, so scoring a text is a sparse dot product.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from citygrain.llm.batches import GOLDEN_GAMMA, mix64, slices, token_hashes
from citygrain.llm.columns import WHITE_SPACE
from citygrain.runtime import materialized, runs_in_tasks, spread

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
MAX_EXAMPLES = 20_000

_MAX_NGRAM = 2
_BIAS_INDEX = FEATURES
_SLICE_BYTES = 1 << 18

# Whitespace delimits tokens, and each run of ASCII punctuation is a separate token.
_BYTE_KINDS = np.ones(256, np.uint8)
_BYTE_KINDS[list(WHITE_SPACE.encode())] = 0
_BYTE_KINDS[list(string.punctuation.encode())] = 2
# Replaces any token equal to the previous one, so that repetition is detected even for unseen words.
_REPEAT_MARKER = np.uint64(1)


class SparseRows(NamedTuple):
    """A sparse feature matrix for a batch of texts, in coordinate (COO) format and sorted by row."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@runs_in_tasks
def hashed_grams(texts: pa.Array) -> Iterator[SparseRows]:
    """Yield batches of hashed unigram and bigram features, without truncating the texts.

    Each value is the square root of the feature's relative frequency, so the vectors have unit L2 norm.
    """
    for batch in slices(texts, _SLICE_BYTES):
        tokens, offsets = token_hashes(batch, _BYTE_KINDS)
        rows = np.repeat(np.arange(len(batch), dtype=np.uint32), np.diff(offsets))
        tokens[1:][
            (tokens[1:] == tokens[:-1]) & (rows[1:] == rows[:-1])
        ] = _REPEAT_MARKER
        ngrams = np.zeros(len(tokens) + 1, np.uint64)
        entries = []
        for shift in range(_MAX_NGRAM):
            ngrams = mix64(ngrams[:-1] * GOLDEN_GAMMA + tokens[shift:])
            keys = (rows[shift:] << FEATURE_BITS) | (
                ngrams >> np.uint64(64 - FEATURE_BITS)
            ).astype(np.uint32)
            entries.append(keys[rows[shift:] == rows[: len(ngrams)]])
        keys, counts = np.unique(np.concatenate(entries), return_counts=True)
        rows = (keys >> FEATURE_BITS).astype(np.intp)
        features = keys & (FEATURES - 1)
        yield SparseRows(
            len(batch),
            rows,
            features,
            np.sqrt(counts / np.bincount(rows, counts)[rows]),
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * margin))


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-Proximal optimizer. Per feature, ``z`` accumulates adjusted gradients and ``n`` squared gradients."""

    alpha: float = 16.0
    beta: float = 1.0
    l1: float = 0.005
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place from one example. Its feature indices must be unique."""
        prev_z, prev_n = z[features], n[features]
        weights = self.weights(prev_z, prev_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[features] = new_n = prev_n + gradient**2
        z[features] = (
            prev_z
            + gradient
            - (np.sqrt(new_n) - np.sqrt(prev_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature, followed by the bias."""

    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1. The full ``text`` is the only input.

        Edge cases: null, empty or blank text is scored using only the bias. All rows, including duplicates, and all
        other columns are preserved. An existing ``score`` column is overwritten.
        """
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(self.weights)

        def predict_proba(texts: pa.Array) -> pa.Array:
            weights = broadcast_weights.value
            margins = [
                np.bincount(x.rows, weights.take(x.features) * x.values, x.count)
                for x in hashed_grams(texts)
            ]
            return pa.array(
                _sigmoid(np.concatenate([[], *margins]) + weights[_BIAS_INDEX])
            )

        return documents.withColumn("score", arrow_udf(predict_proba, "double")("text"))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    optimizer: Ftrl = Ftrl(),
    epochs: int = 4,
    num_shards: int = 6,
) -> QualityModel:
    """Train a classifier for ``labels.quality`` on the full text of up to ``max_examples`` labeled documents.

    Examples are sampled by hash, and the model is deterministic regardless of partitioning.

    Edge cases: labels other than 0 or 1 and labels without a matching document are ignored. Examples are
    deduplicated by id and label. With no examples, every score is 0.5.
    """
    sample_key = xxhash64("doc_id", "quality")
    sampled = (
        labels.where(col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    examples = documents.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    examples = examples.groupBy(sample_key.alias("draw"), "quality").agg(
        F.min("text").alias("text")
    )

    state = np.zeros((2, FEATURES + 1))
    with materialized(
        examples.withColumn("shard", pmod("draw", lit(num_shards)))
    ) as examples:
        for _ in range(epochs):
            state = _train_epoch(examples, optimizer, state)
    return QualityModel(optimizer.weights(*state))


def _train_epoch(examples: DataFrame, optimizer: Ftrl, state: np.ndarray) -> np.ndarray:
    """Train each shard from ``state`` and average the results. The driver collects one fixed-size state per shard."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        local_state = broadcast_state.value.copy()
        labels = iter(shard["quality"].to_pylist())
        for x in hashed_grams(shard["text"].combine_chunks()):
            row_ends = np.searchsorted(x.rows, np.arange(1, x.count))
            for features, values in zip(
                np.split(x.features, row_ends), np.split(x.values, row_ends)
            ):
                optimizer.learn(
                    *local_state,
                    np.append(features, _BIAS_INDEX),
                    np.append(values, 1.0),
                    next(labels),
                )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "state": [local_state.astype(np.float32).tobytes()],
            }
        )

    results = (
        spread(examples, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "shard long, state binary")
        .collect()
    )
    broadcast_state.unpersist()
    states = [
        np.frombuffer(row.state, np.float32).reshape(state.shape)
        for row in sorted(results)
    ]
    return np.mean(states, axis=0, dtype=float) if states else state
