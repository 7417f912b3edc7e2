"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict rules detect unambiguous matches. High-recall patterns also generate overlapping candidate spans, which
gradient-boosted trees score by format and context. A calibrated threshold per kind selects the ones to redact. The
trees are compiled to SQL, so the corpus is scanned once, in the JVM, without a shuffle.
"""

from __future__ import annotations

import codecs
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    col,
    concat,
    count,
    count_if,
    create_map,
    decode,
    element_at,
    encode,
    exists,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from citygrain.llm.boosting import BoostedTrees, ExampleCounts, fit_trees
from citygrain.llm.columns import let, prefix_scan, with_results
from citygrain.llm.pii_spans import (
    KINDS,
    candidate_spans,
    may_contain_pii,
    strict_spans,
)
from citygrain.operators.columns import with_expensive_columns

MAX_CANDIDATES = 50_000

_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """A calibrated span classifier with a probability threshold for redacting each kind of PII."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def find(self, documents: DataFrame) -> DataFrame:
        """Add ``spans``, an array of PII detections with ``kind``, ``start``, ``end``, ``score`` and a ``strict`` flag.

        Spans are sorted by start, then kind. Strict spans are always kept. A candidate that meets its threshold is
        dropped only if another span contains it.

        Edge cases: null or empty text has no spans. All rows, including duplicates, and all other columns are
        preserved. An existing ``spans`` column is overwritten.
        """
        text = when(may_contain_pii(col("text")), col("text")).otherwise("")
        df = documents.select(struct("*").alias("row"), text.alias("text"))
        df = with_expensive_columns(
            df,
            strict=strict_spans(col("text")),
            candidates=candidate_spans(col("text")),
        )

        scores = expr(f"transform(candidates.features, x -> {self.trees.sql('x')})")
        thresholds = create_map(
            *[lit(value) for entry in self.thresholds.items() for value in entry]
        )
        scored = zip_with(
            "candidates",
            scores,
            lambda span, score: _scored_span(span, score, strict=False),
        )
        selected = F.filter(
            scored, lambda span: span["score"] >= thresholds[span["kind"]]
        )
        strict_matches = transform(
            "strict", lambda span: _scored_span(span, lit(1.0), strict=True)
        )
        return with_results(
            df,
            documents.columns,
            {
                "spans": _sort_spans(
                    _drop_covered_spans(concat(strict_matches, selected))
                )
            },
        )

    def redact(self, documents: DataFrame) -> DataFrame:
        """Run ``find`` and replace each span in ``text`` with a placeholder such as ``<EMAIL>``. Null text stays null.

        Overlapping spans merge into one placeholder of the first span's kind. ``spans`` refers to the original text.
        """
        return self.find(documents).withColumn(
            "text", _redact_spans(col("text"), col("spans"))
        )


def fit_span_model(
    annotated: DataFrame, max_candidates: int = MAX_CANDIDATES
) -> SpanModel:
    """Train on ``text`` and ground-truth ``spans``, such as the output of ``pii_examples.generate_synthetic_texts``.

    A candidate is positive if a ground-truth span of the same kind contains it. Up to ``max_candidates`` are sampled by
    hash and aggregated by feature vector. A quarter of the texts are held out for calibration and threshold selection.
    """
    candidates = annotated.select("text", "spans", inline(candidate_spans(col("text"))))

    def contains_candidate(span: Column) -> Column:
        return (
            (span["kind"] == col("kind"))
            & (span["start"] <= col("start"))
            & (col("end") <= span["end"])
        )

    examples = candidates.select(
        xxhash64("text", "kind", "start", "end").alias("draw"),
        (pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0).alias("held_out"),
        "kind",
        "features",
        exists("spans", contains_candidate).alias("positive"),
    )
    groups = (
        examples.orderBy("draw")
        .limit(max_candidates)
        .groupBy("held_out", "kind", "features")
    )
    rows = sorted(groups.agg(count("*"), count_if("positive")).collect())
    if not rows:
        raise ValueError(
            "The annotated texts hold nothing that could be taken for personal data"
        )
    held_out, kinds, *columns = map(np.array, zip(*rows))
    counts = ExampleCounts(*columns)
    trees = fit_trees(counts.where(~held_out)).calibrated(counts.where(held_out))
    return SpanModel(
        trees,
        {
            kind: trees.best_threshold(counts.where(held_out & (kinds == kind)))
            for kind in KINDS
        },
    )


def _scored_span(span: Column, score: Column, strict: bool) -> Column:
    fields = [span[name].alias(name) for name in ("kind", "start", "end")]
    return struct(*fields, score.alias("score"), lit(strict).alias("strict"))


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            array_position(lit(list(KINDS)), span["kind"]),
            span.alias("span"),
        )

    return sort_array(transform(spans, with_sort_key))["span"]


def _drop_covered_spans(spans: Column) -> Column:
    """Drop non-strict spans contained in another span. For equal ranges, prefer strict spans, then higher scores."""

    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["strict"],
            -span["score"],
            span.alias("span"),
        )

    def keep_uncovered(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, i: span["strict"]
            | (i == 0)
            | (span["end"] > get(max_ends, i - 1)),
        )

    return let(
        sort_array(transform(spans, with_sort_key))["span"],
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest),
            lambda max_ends: keep_uncovered(ordered, max_ends),
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. The text is sliced as UTF-32 so that offset lookups take constant time."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = utf32.substr(4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    max_ends = prefix_scan(array_prepend(spans["end"], 0), greatest)
    redacted = let(
        encode(text, "UTF-32"),
        lambda utf32: let(max_ends, lambda ends: build_redacted_text(utf32, ends)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
