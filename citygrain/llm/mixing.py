"""Mix sources to target weights by capped water-filling.

Each source is allocated a share of the word budget proportional to its weight. A source that would exceed
``max_epochs`` is capped, and the excess is redistributed by weight until no source exceeds its cap. For example, a
source with a target of 2.3 epochs contributes every document twice, plus a seeded random sample of 30% of its words.

Edge cases: null and blank texts have no words. A null source is treated like any other. Sources without a positive
weight or without words contribute nothing. Duplicate rows all count, and rows with the same ID and text are sampled
together. A null ``doc_id`` is allowed. Empty input produces an empty mix. Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from citygrain.llm.columns import WORD_PATTERN
from citygrain.llm.ordering import with_exclusive_prefix_sum
from citygrain.operators.columns import literal_table
from citygrain.runtime import materialize

Weights = DataFrame | Mapping[str | None, float]

# The sampling hash has 63 bits. The cutoff for a source's partial epoch is found by the top 10 bits, top 20, then all.
_SAMPLE_HASH_BITS = 63
_RADIX_SHIFTS = (53, 43, 0)


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code-point order with nulls last."""
    sources = documents.select("source").distinct()
    ranked = with_exclusive_prefix_sum(
        sources, [asc_nulls_last("source")], lit(1), "rank"
    )
    weights = array(*[lit(float(weight)) for weight in cycle])
    return ranked.select("source", weights[col("rank") % len(cycle)].alias("weight"))


@dataclass(frozen=True)
class Mix:
    """A weighted source mix. ``weights`` maps sources to weights, or is a DataFrame of ``source`` and ``weight``.

    ``budget`` is the output size as a multiple of the corpus word count. If the caps make that unreachable, every
    weighted source is sampled up to its cap. Results are deterministic for a given seed, regardless of partitioning.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def report(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``size`` in words, its source's size and ``target``, the words ``taken``, and ``repeats``.

        Documents are never split, so a source deviates from its rounded target by at most half a document.
        """
        word_counts = self._sized(documents)
        planned = word_counts.join(self._plan(word_counts), "origin").withColumn(
            "repeats", _repeat_count()
        )
        sampled_words = (col("size") * col("repeats")).alias("taken")
        return planned.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "repeats",
            "origin.source",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the rows of ``documents`` unchanged, each repeated as many times as it is sampled."""
        keyed = documents.select(
            struct("*").alias("row"), _source_join_key(), self._draw()
        )
        planned = keyed.join(self._plan(self._sized(documents)), "origin")
        return planned.select(
            "row", explode(array_repeat(lit(0), _repeat_count()))
        ).select("row.*")

    def _draw(self) -> Column:
        return shiftrightunsigned(
            xxhash64(lit(self.seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
        ).alias("draw")

    def _sized(self, documents: DataFrame) -> DataFrame:
        word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast(
            "long"
        )
        return materialize(
            documents.select(
                "doc_id", _source_join_key(), word_count.alias("size"), self._draw()
            )
        )

    def _plan(self, word_counts: DataFrame) -> DataFrame:
        """Build the per-source sampling plan, materialized so joins broadcast it if small or else split hot keys."""
        weights = self.weights
        if not isinstance(weights, DataFrame):
            weights = literal_table(
                word_counts.sparkSession,
                weights.items(),
                "source string, weight double",
            )
        weights = weights.groupBy(_source_join_key()).agg(
            F.max(col("weight").cast("double")).alias("weight")
        )
        sources = (
            word_counts.groupBy("origin")
            .agg(F.sum("size").alias("source_size"))
            .join(weights, "origin", "left")
        )
        sources = materialize(
            sources.withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))
        )

        quota = F.round("target").cast("long")
        epoch_size = greatest("source_size", lit(1))
        targets = _water_fill(sources, self.budget, self.max_epochs)
        targets = targets.withColumns(
            {
                "epochs": call_function("div", quota, epoch_size),
                "owed": quota % epoch_size,
            }
        )
        return materialize(
            targets.join(
                _with_fillers(word_counts, _find_cutoffs(word_counts, targets)),
                "origin",
                "left",
            )
        )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _repeat_count() -> Column:
    in_partial_epoch = (col("draw") < col("cutoff")) | (col("draw") == col("filler"))
    return (col("epochs") + when(in_partial_epoch, 1).otherwise(0)).cast("int")


def _water_fill(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by raising the water level (words per unit of weight) until no more sources reach their cap."""
    cap = col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", least(cap.cast("double"), col("weight") * level)
            )
        level = next_level


def _find_cutoffs(word_counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's first hash (``cutoff``) that would exceed ``owed`` words, and the shortfall (``gap``) before it.

    Uses radix selection on partial sums, so no task has to sort an entire source.
    """
    search_state = targets.where("owed > 0").select(
        "origin", "owed", lit(0).cast("long").alias("prefix")
    )
    running_total = F.sum("size").over(Window.partitionBy("origin").orderBy("prefix"))
    for prev_shift, shift in zip((_SAMPLE_HASH_BITS, *_RADIX_SHIFTS), _RADIX_SHIFTS):
        candidates = word_counts.join(search_state.drop("size"), "origin").where(
            shiftright("draw", prev_shift) == col("prefix")
        )
        bins = candidates.groupBy(
            "origin", "owed", shiftright("draw", shift).alias("prefix")
        )
        bins = bins.agg(F.sum("size").alias("size")).withColumn(
            "owed", col("owed") - running_total + col("size")
        )
        search_state = materialize(bins.where("owed >= 0 AND owed < size"))
    return search_state.select(
        "origin", col("prefix").alias("cutoff"), col("owed").alias("gap")
    )


def _with_fillers(word_counts: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return each ``cutoff`` with the hash (``filler``) of the unsampled document that most reduces the gap, if any."""
    unsampled = word_counts.join(cutoffs, "origin").where(col("draw") >= col("cutoff"))
    candidates = unsampled.groupBy(*cutoffs.columns, "draw").agg(
        F.abs(F.sum("size") - col("gap")).alias("miss")
    )
    best_fit = F.min(when(col("miss") < col("gap"), struct("miss", "draw")))
    return candidates.groupBy("origin", "cutoff").agg(best_fit["draw"].alias("filler"))
