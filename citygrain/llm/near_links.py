"""Verify near-duplicate edges within candidate *neighborhoods* of any size, without enumerating all pairs.

1. Each neighborhood is split into blocks of bounded size, each including the neighborhood's *anchor*. A task computes
   exact similarities within a block and returns only a spanning forest. Large near-duplicate clusters merge here.
2. In a multi-block neighborhood, a text can have further edges only if enough of its shingles occur in other
   clusters. This exact bound prunes large groups of texts that merely share a passage.
3. Of the remaining nodes, the *minority* nodes (those outside the neighborhood's largest cluster) are compared with
   all its other blocks, so that blocking loses no edges.

The first two steps are linear. The last costs the number of minority blocks times the total number of blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from citygrain.llm.shingles import hash_shingle_occurrences, weighted_jaccard_matrix
from citygrain.operators.components import connected_components
from citygrain.runtime import Store, runs_in_tasks, spread


@dataclass(frozen=True)
class Linker:
    """Link similar nodes. ``texts`` has the ``text`` of every candidate ``node``; see ``NearDuplicates`` for settings."""

    texts: DataFrame
    store: Store
    threshold: float
    shingle_words: int
    block_texts: int
    block_shingles: int

    def labelled(self, nodes: DataFrame, members: DataFrame) -> DataFrame:
        """Add a connected component ``label`` to ``nodes``. ``members`` has ``anchor``, ``node`` and ``size``."""
        block_counts = members.groupBy("anchor").agg(
            self._blocks(self._load()).alias("blocks")
        )
        block_counts = self.store(block_counts.where("blocks > 1"))
        labels = connected_components(
            self._links(_assign_blocks(members, block_counts))
        )

        multi_block = self.store(
            _with_component_labels(
                members.join(block_counts, "anchor", "left_semi"), labels
            )
        )
        merges = connected_components(
            self._links(self._stray_tiles(self.store(self.promising(multi_block))))
        )
        return _with_component_labels(
            _with_component_labels(nodes, labels).withColumn("node", col("label")),
            merges,
        ).drop("node")

    def promising(self, members: DataFrame) -> DataFrame:
        """Filter to members that could reach the similarity threshold with a member of another ``label``.

        The upper bound assumes the smallest possible match containing every shingle shared with other labels.
        """
        shingle_words = self.shingle_words
        shingles = arrow_udf(
            lambda texts: hash_shingle_occurrences(texts, shingle_words), "array<long>"
        )("text")
        texts = members.select("node", "label").distinct().join(self.texts, "node")
        node_shingles = self.store(
            texts.select("node", "label", shingles.alias("shingles"))
        )
        node_shingles = node_shingles.select(
            "node", "label", explode("shingles").alias("shingle")
        )

        # Rebalance aggregates before joining so that AQE can split hot keys in the join.
        shared = (
            node_shingles.groupBy("shingle")
            .agg((F.min("label") != F.max("label")).alias("shared"))
            .where("shared")
        )
        overlaps = (
            node_shingles.join(shared.hint("rebalance"), "shingle", "left_semi")
            .groupBy("node")
            .count()
        )
        min_sizes = (
            members.groupBy("anchor")
            .agg(F.min("size").alias("smallest"))
            .hint("rebalance")
        )
        max_similarity = col("count") / (
            col("size") + greatest("smallest", "count") - col("count")
        )
        candidates = members.join(overlaps, "node").join(min_sizes, "anchor")
        return candidates.where(max_similarity >= self.threshold).select(
            *members.columns
        )

    def _load(self) -> Column:
        return F.sum(greatest("size", lit(self.block_shingles // self.block_texts)))

    def _blocks(self, load: Column) -> Column:
        return ceil(load / self.block_shingles)

    def _stray_tiles(self, members: DataFrame) -> DataFrame:
        """Assign members to tiles: pairs of blocks in which at least one block holds minority nodes."""
        loads = members.groupBy("anchor", "label").agg(self._load().alias("load"))
        layouts = loads.groupBy("anchor").agg(
            F.max(struct("load", "label"))["label"].alias("largest"),
            self._blocks(F.sum("load") - F.max("load")).alias("stray_blocks"),
            self._blocks(F.max("load")).alias("main_blocks"),
        )
        df = members.join(self.store(layouts.where("stray_blocks > 0")), "anchor")
        n_minority = col("stray_blocks")
        n_main = col("main_blocks")
        is_minority = col("label") != col("largest")
        df = df.withColumn(
            "own",
            when(is_minority, _block_id(n_minority)).otherwise(
                n_minority + _block_id(n_main)
            ),
        )
        other_blocks = sequence(
            lit(0), when(is_minority, n_minority + n_main).otherwise(n_minority) - 1
        )
        return df.select(
            "anchor",
            "node",
            "label",
            "own",
            array_remove(other_blocks, col("own")).alias("others"),
        )

    def _links(self, assignments: DataFrame) -> DataFrame:
        """Find edges between labels in each tile. A node's tiles pair its ``own`` block with each of its ``others``."""
        df = assignments.join(self.texts, "node").withColumn("other", explode("others"))
        tile_key = array("anchor", least("own", "other"), greatest("own", "other"))
        tiles = spread(
            df.select(tile_key.alias("tile"), "label", "text"), "tile"
        ).groupBy("tile")
        shingle_words = self.shingle_words
        threshold = self.threshold
        return tiles.applyInArrow(
            lambda tile: _spanning_links(tile, shingle_words, threshold),
            "a long, b long",
        )


@runs_in_tasks
def _spanning_links(tile: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    """Return one edge per label, pointing to the first label of its connected component in this tile."""
    labels = tile["label"].to_numpy()
    adjacency = (
        weighted_jaccard_matrix(tile["text"].combine_chunks(), shingle_words)
        >= threshold
    ) | (labels[:, None] == labels)
    roots = np.arange(len(labels))
    while not np.array_equal(
        min_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = min_roots[min_roots]
    _, first_indices = np.unique(labels, return_index=True)
    return pa.table({"a": labels[first_indices], "b": labels[roots[first_indices]]})


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("anchor", "node"), n_blocks)


def _assign_blocks(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Assign each node to one block of its neighborhood and replicate the anchor to all. Each block is its own tile."""
    n_blocks = coalesce("blocks", lit(1))
    is_anchor = col("node") == col("anchor")
    block_ids = when(is_anchor, sequence(lit(0), n_blocks - 1)).otherwise(
        array(_block_id(n_blocks))
    )
    assignments = members.join(block_counts, "anchor", "left").withColumn(
        "own", explode(block_ids)
    )
    return assignments.select(
        "anchor",
        "node",
        col("node").alias("label"),
        "own",
        array("own").alias("others"),
    )


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Set ``label`` to the node's component, or to the node itself if it has no edges."""
    return (
        nodes.join(components, "node", "left")
        .withColumn("label", coalesce("component", "node"))
        .drop("component")
    )
