"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a random hypervector. A trigram's vector binds its letter vectors, each permuted once more than the
next to encode order. A text's profile bundles (sums) its trigram vectors, and a language's prototype bundles the
profiles of its texts. Each text is assigned to the prototype with the highest cosine similarity.

The hypervectors are sparse block codes (Laiho et al., 2015): each of 16 blocks holds a single +1 or -1. Permuting
rotates the blocks. Binding is block-wise negacyclic convolution, which adds the positions and multiplies the signs.
An 8,192-dimensional vector is therefore stored as 16 phases, and bundling it takes 16 additions.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    create_map,
    lit,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from citygrain.llm.batches import GOLDEN_GAMMA, mix64, slices
from citygrain.runtime import runs_in_tasks

UNDETERMINED = "und"
BLOCKS, BLOCK_SIZE = 16, 512
DIMENSIONS = BLOCKS * BLOCK_SIZE
TEXTS_PER_LANGUAGE = 10_000
MAX_LANGUAGES = 1_000

# About five standard deviations: unrelated hypervectors have a mean cosine of 0 and a stddev of 1 / sqrt(DIMENSIONS).
MIN_SCORE = 0.05

_GRAM, _LETTER_BITS = 3, 21
_SLICE_BYTES = 1 << 20
# Normalized profiles are summed as fixed-point integers at this scale, so the result is independent of summation order.
_FIXED_POINT = 1 << 20


def letter_phases(code_points: np.ndarray) -> np.ndarray:
    """Return one hypervector per letter. Phase ``p`` encodes +1 at block position ``p``, or -1 at ``p - BLOCK_SIZE``."""
    indices = code_points.astype(np.uint64)[:, None] * np.uint64(BLOCKS) + np.arange(
        BLOCKS, dtype=np.uint64
    )
    return (mix64(indices * GOLDEN_GAMMA) % np.uint64(2 * BLOCK_SIZE)).astype(np.int16)


@runs_in_tasks
def profiles(texts: pa.Array) -> Iterator[np.ndarray | None]:
    """Yield the L2-normalized profile of each text, or None if it has no letters.

    Text is lowercased, and each run of characters other than letters and marks collapses to one space. Trigrams are
    weighted by the square root of their count, so that a single repeated word doesn't dominate the profile.
    """
    for text_slice in slices(texts, _SLICE_BYTES):
        normalized = (
            f" {unicodedata.normalize('NFC', text).lower()} "
            for text in text_slice.to_pylist()
        )
        encoded_texts = [
            np.frombuffer(text.encode("utf-32-le"), "<u4") for text in normalized
        ]
        alphabet = np.flatnonzero(np.bincount(np.concatenate(encoded_texts)))
        categories = np.array(
            [unicodedata.category(chr(code_point))[0] for code_point in alphabet]
        )
        letters = alphabet[categories == "L"]
        marks = alphabet[categories == "M"]
        # Symbol 0 is the space, followed by the marks and then the letters.
        symbol_code_points = np.concatenate([[ord(" ")], marks, letters])
        symbol_lookup = np.zeros(alphabet[-1] + 1, np.int64)
        symbol_lookup[symbol_code_points] = np.arange(len(symbol_code_points))
        permuted = [
            np.roll(letter_phases(symbol_code_points), lag, axis=1)
            for lag in range(_GRAM)
        ]
        for code_points in encoded_texts:
            symbols = symbol_lookup.take(code_points)
            yield _bundle(symbols, permuted) if symbols.max() > len(marks) else None


def _bundle(symbols: np.ndarray, permuted: list[np.ndarray]) -> np.ndarray:
    symbols = symbols[np.append(True, (symbols[1:] | symbols[:-1]) != 0)]
    ngrams = sum(
        symbols[_GRAM - 1 - lag : len(symbols) - lag] << (_LETTER_BITS * lag)
        for lag in range(_GRAM)
    )
    ngrams, counts = np.unique(ngrams, return_counts=True)
    letters = (
        (ngrams >> (_LETTER_BITS * lag)) & ((1 << _LETTER_BITS) - 1)
        for lag in range(_GRAM)
    )
    ngram_phases = sum(
        phases.take(letter, axis=0) for phases, letter in zip(permuted, letters)
    ) & (2 * BLOCK_SIZE - 1)
    bins = ngram_phases + np.arange(BLOCKS) * 2 * BLOCK_SIZE
    sums = np.bincount(
        bins.ravel(), np.sqrt(counts).repeat(BLOCKS), 2 * DIMENSIONS
    ).reshape(BLOCKS, 2, BLOCK_SIZE)
    profile = (sums[:, 0] - sums[:, 1]).ravel()
    return profile * (1 / (np.linalg.norm(profile) or 1))


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier holding the fitted ``languages`` in code-point order and a unit-length prototype for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` (cosine similarity clipped to [0, 1]), based only on the full ``text``.

        Edge cases: a text that is null or has no letters gets ``und`` with score 0, as does every text if the model
        has no languages. Ties resolve to the first language. All rows are preserved, including duplicates. Other
        columns pass through unless a result column of the same name overwrites them.
        """
        prediction = self._guess(documents)
        return documents.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def accepted(
        self,
        documents: DataFrame,
        wanted: Iterable[str] | None = None,
        min_score: float = MIN_SCORE,
    ) -> DataFrame:
        """Filter to rows whose predicted language is in ``wanted`` and whose score is at least ``min_score``.

        ``wanted`` defaults to all fitted languages. A model with no languages rejects only texts without letters.
        """
        if not self.languages:
            return documents.where(col("text").rlike(r"\p{L}"))
        prediction = self._guess(documents)
        wanted = list(self.languages if wanted is None else wanted)
        return documents.where(
            prediction["lang"].isin(wanted) & (prediction["score"] >= min_score)
        )

    def _guess(self, documents: DataFrame) -> Column:
        languages = self.languages
        prototypes_bc = documents.sparkSession.sparkContext.broadcast(self.prototypes)

        def find_nearest_language(profile: np.ndarray | None) -> tuple[str, float]:
            if profile is None or not languages:
                return UNDETERMINED, 0.0
            similarities = prototypes_bc.value @ profile
            return languages[similarities.argmax()], min(
                max(similarities.max(), 0.0), 1.0
            )

        def predict_batch(texts: pa.Array) -> pa.Array:
            predictions = [
                find_nearest_language(profile) for profile in profiles(texts)
            ]
            return pa.array(
                predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
            )

        return arrow_udf(predict_batch, "lang string, score double")("text")


def fit_languages(
    training_df: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Fit a prototype for each ``lang`` on about ``texts_per_language`` full texts, or on all if it has fewer.

    Sampling uses a hash of ``doc_id`` and ``text``, so it is deterministic. Rows with a null label or no letters are
    ignored. If no usable rows remain, the model has no languages.
    """
    training_df = training_df.select("doc_id", "lang", "text").dropna(subset="lang")
    counts = training_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it can hardly name languages"
        )
    fractions = [
        lit(value)
        for lang, count in counts
        for value in (lang, texts_per_language / count)
    ]
    sample_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 11) / 2.0**53
    sample = training_df.where(
        sample_hash < create_map(*fractions).cast("map<string, double>")[col("lang")]
    )

    sums_df = sample.select("lang", "text").mapInArrow(
        _partial_bundles, "lang string, bundle array<long>"
    )
    sums_df = (
        sums_df.select("lang", posexplode("bundle"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )
    bundles = (
        sums_df.groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "value")))["value"])
        .collect()
    )
    bundles = dict(sorted(bundles))
    sums = np.array(list(bundles.values()), float).reshape(-1, DIMENSIONS)
    return LanguageModel(
        tuple(bundles), sums / np.linalg.norm(sums, axis=1, keepdims=True)
    )


def _partial_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bundles: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, profile in zip(batch["lang"].to_pylist(), profiles(batch["text"])):
            if profile is not None:
                bundles[lang] = bundles.get(lang, 0) + np.rint(
                    profile * _FIXED_POINT
                ).astype(np.int64)
    if bundles:
        yield pa.record_batch({"lang": list(bundles), "bundle": list(bundles.values())})
