"""Cluster near duplicates by the weighted Jaccard similarity of their word shingles.

1. Every text gets a DartMinHash signature, split into LSH bands. Texts with the same shingles become one *node*.
2. Nodes that match in a band share a bucket. A bucket's *anchor* is its most connected node, and buckets with the same
   anchor form a *neighborhood*. Every candidate pair falls within a neighborhood, so pairs are never enumerated.
3. ``near_links`` verifies the neighborhoods on the full texts. Clusters are the connected components of its edges.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    monotonically_increasing_id,
    struct,
)

from citygrain.llm.batches import slices
from citygrain.llm.columns import document_key
from citygrain.llm.darts import band_hashes, signatures
from citygrain.llm.near_links import Linker
from citygrain.llm.shingles import weighted_shingles
from citygrain.runtime import Store, materialize, runs_in_tasks, workspace

_SLICE_BYTES, _SLICE_ROWS = 1 << 17, 48
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class NearDuplicates:
    """Cluster texts by linking pairs with similarity of at least ``threshold``, verified on the full texts.

    With 32 bands of 5 hash values, a pair at exactly 0.8 has a false negative probability of 3 in a million.
    A block holds about ``block_texts`` texts or ``block_shingles`` shingles, whichever is reached first.

    Edge cases: matching ignores case and the type of whitespace. Null, empty and blank texts form one cluster. A text
    shorter than one shingle matches only texts with the same words. A null ``doc_id`` sorts last. Empty input returns
    no rows. Other columns are never read.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_texts: int = 512
    block_shingles: int = 1 << 19

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` (smallest ID in the cluster) and ``class_size`` per row, duplicates included."""
        with workspace() as store:
            members = self._classify(documents, store)
            return materialize(
                members.select(
                    "key.doc_id", col("keeper.doc_id").alias("class_id"), "class_size"
                )
            )

    def drop(self, documents: DataFrame) -> DataFrame:
        """Deduplicate to exactly one unchanged row per cluster, choosing one with the smallest ``doc_id``."""
        with workspace() as store:
            members = self._classify(documents, store).where("class_size > 1")
            keep_flags = members.groupBy(
                "key", (col("key") == col("keeper")).alias("stays")
            ).count()
            keep_flags = materialize(keep_flags.where("NOT stays OR count > 1"))
        keyed = documents.select(document_key().alias("key"), struct("*").alias("row"))
        retained = keyed.join(keep_flags, "key", "left_anti")
        duplicate_keys = keep_flags.where("stays")
        if not duplicate_keys.isEmpty():
            retained = retained.union(
                keyed.join(duplicate_keys, "key", "left_semi").dropDuplicates(["key"])
            )
        return retained.select("row.*")

    def _classify(self, documents: DataFrame, store: Store) -> DataFrame:
        """Return each row's ``key`` with its cluster's representative (``keeper``) and ``class_size``.

        Aggregates are materialized before being joined back, so that AQE can split hot keys.
        """
        texts = documents.select(document_key().alias("key"), "text")
        sketches = store(self._sketches(texts))
        nodes = sketches.groupBy("digest").agg(
            F.min("key").alias("key"), count("*").alias("rows")
        )
        nodes = store(nodes.withColumn("node", monotonically_increasing_id()))

        members = store(_build_neighborhoods(sketches, nodes, store))
        candidates = nodes.join(members, "node", "left_semi").join(texts, "key")
        candidates = store(candidates.select("node", "text").distinct())
        linker = Linker(
            candidates,
            store,
            self.threshold,
            self.shingle_words,
            self.block_texts,
            self.block_shingles,
        )
        nodes = store(linker.labelled(nodes, members))

        clusters = store(
            nodes.groupBy("label").agg(
                F.min("key").alias("keeper"), F.sum("rows").alias("class_size")
            )
        )
        return sketches.select("key", "digest").join(
            store(nodes.drop("key").join(clusters, "label")), "digest"
        )

    def _sketches(self, texts: DataFrame) -> DataFrame:
        """Return each text's ``key``, shingle ``digest``, shingle count (``size``) and LSH ``bands``."""
        params = (self.shingle_words, self.bands, self.band_size)
        schema = f"key {texts.schema['key'].dataType.simpleString()}, digest binary, size long, bands array<long>"
        return texts.mapInArrow(
            lambda batches: (_sketch_batch(batch, *params) for batch in batches), schema
        )


def _build_neighborhoods(
    sketches: DataFrame, nodes: DataFrame, store: Store
) -> DataFrame:
    """Return each ``anchor`` with every ``node`` in its buckets and that node's ``size``."""
    entries = sketches.join(nodes.drop("digest"), "key").select(
        "node", "size", explode("bands").alias("bucket")
    )
    shared_buckets = store(entries.groupBy("bucket").count().where("count > 1"))
    collisions = entries.join(shared_buckets, "bucket").groupBy("node", "size")
    collisions = collisions.agg(
        F.sum("count").alias("mates"), collect_set("bucket").alias("buckets")
    )
    entries = store(collisions).withColumn("bucket", explode("buckets"))
    anchors = store(
        entries.groupBy("bucket").agg(
            F.max(struct("mates", "node"))["node"].alias("anchor")
        )
    )
    return entries.join(anchors, "bucket").select("anchor", "node", "size").distinct()


@runs_in_tasks
def _sketch_batch(
    batch: pa.RecordBatch, shingle_words: int, bands: int, band_size: int
) -> pa.RecordBatch:
    digests, sizes, hashes = [], [], []
    for text_slice in slices(batch["text"], _SLICE_BYTES, _SLICE_ROWS):
        shingle_sets = weighted_shingles(text_slice, shingle_words)
        entries = np.column_stack(
            [shingle_sets.elements, shingle_sets.weights.view(np.uint64)]
        )
        for doc_entries in np.split(
            entries,
            np.searchsorted(shingle_sets.owners, np.arange(1, shingle_sets.count)),
        ):
            digests.append(
                hashlib.sha256(doc_entries.tobytes()).digest()[:_DIGEST_BYTES]
            )
        sizes.append(shingle_sets.totals().astype(np.int64))
        hashes.append(
            band_hashes(signatures(shingle_sets, bands * band_size), bands).ravel()
        )
    hashes = pa.FixedSizeListArray.from_arrays(np.concatenate(hashes), bands).cast(
        pa.list_(pa.int64())
    )
    return pa.record_batch(
        {
            "key": batch["key"],
            "digest": digests,
            "size": np.concatenate(sizes),
            "bands": hashes,
        }
    )
