"""Incrementally update the zone features as listings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    explode,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from citygrain.functions.arithmetic import zero_if_null
from citygrain.operators.columns import union_by_name, union_with_source_index
from citygrain.operators.prefilter import bitmap_prefilter
from citygrain.operators.ranking import top_k_distinct
from citygrain.plans.features import (
    FEATURE_TYPES,
    MAX_NAME_EXAMPLES,
    NAME_SEPARATOR,
    zone_counts,
)
from citygrain.plans.places import (
    PLACE_KEYS,
    PLACE_TYPES,
    deduplicate_places,
    assign_zones,
)
from citygrain.runtime import materialized, scratch_path
from citygrain.sources.places import arriving_listings
from citygrain.sources.stored_table import ChangeId, StoredTable
from citygrain.sources.zones import ZoneLayer, load_zones
from citygrain.streaming.runner import run_streams

PLACE_BUCKETS = 8

_ZONE, _NAME = "taxi_zone_id", "feature_name"
_MATCH_TYPES = {**PLACE_TYPES, "place_hash": "bigint", _ZONE: "bigint"}
_COUNT_TYPES = {
    name: dtype for name, dtype in FEATURE_TYPES.items() if name != "poi_name_examples"
}


def maintain_features(
    listings: DataFrame, zones: ZoneLayer, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Assign each micro-batch's places to zones once, append the changes to a ledger and update the zone features.

    In the ledger, a positive ``weight`` adds a place to a zone, and a negative one retracts it when an earlier
    listing arrives late. The ledger is append-only and is prefiltered by the batch's hashes at scan time, so shuffle
    and write volume scale with the batch size. Features are committed before the ledger, so a batch replayed after
    a restart computes the same changes.
    """
    spark = listings.sparkSession
    bucket = pmod("place_hash", PLACE_BUCKETS)
    ledger = StoredTable(
        spark, f"{output_dir}/places", {**_MATCH_TYPES, "weight": "bigint"}, bucket
    )
    features = StoredTable(
        spark,
        f"{output_dir}/features",
        {_ZONE: "bigint", **_COUNT_TYPES, "names": "array<string>"},
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        located = assign_zones(deduplicate_places(batch), zones, "left").withColumn(
            "place_hash", xxhash64(*PLACE_KEYS)
        )
        with materialized(
            located.select(*_MATCH_TYPES, lit(1).alias("weight"))
        ) as incoming:
            existing = bitmap_prefilter(
                ledger.read(ledger.partitions_of(incoming)), incoming, "place_hash"
            )
            with materialized(_compute_ledger_changes(existing, incoming)) as changes:
                features.overwrite(
                    _apply_ledger_changes(features.read(), changes, ledger.read()),
                    ChangeId("listings", batch_id),
                )
                ledger.append(changes, ChangeId("listings", batch_id))

    run_streams(
        spark,
        {"listings": listings.writeStream.foreachBatch(process_batch)},
        output_dir,
        interval,
    )
    with_examples = features.read().withColumn(
        "poi_name_examples", array_join("names", NAME_SEPARATOR)
    )
    return with_examples.select(_ZONE, *FEATURE_TYPES)


def _compute_ledger_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return inserts for incoming listings that are now a place's earliest, and retractions for those they replace."""
    weight = col("weight")
    row_no = col("row_no")
    is_existing = col("input_no") == 1
    combined = union_with_source_index([existing, incoming], "input_no").groupBy(
        *_MATCH_TYPES, "input_no"
    )
    combined = combined.agg(F.sum(weight).alias("weight")).where(weight > 0)
    earliest = F.min(struct(row_no, "input_no")).over(Window.partitionBy(*PLACE_KEYS))
    flagged = combined.withColumn("is_first", struct(row_no, "input_no") == earliest)
    return flagged.where(col("is_first") != is_existing).withColumn(
        "weight", when(is_existing, -weight).otherwise(weight)
    )


def _apply_ledger_changes(
    features: DataFrame, changes: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Apply ``changes`` to each zone's counts and example names.

    Counts are updated incrementally. Names are recomputed from the ledger only for zones with a retracted example.
    """
    changes = changes.where(isnotnull(_ZONE))
    current_examples = features.select(_ZONE, explode("names").alias(_NAME))
    retracted_examples = changes.where("weight < 0").join(
        current_examples, [_ZONE, _NAME], "left_semi"
    )
    needs_recompute = col(_ZONE).isin(
        retracted_examples.agg(collect_set(_ZONE)).first()[0]
    )

    candidate_names = union_by_name(
        [current_examples, changes.where("weight > 0")]
    ).where(~needs_recompute)
    recomputed_names = (
        union_by_name([ledger, changes]).where(needs_recompute).groupBy(_ZONE, _NAME)
    )
    recomputed_names = recomputed_names.agg(F.sum("weight").alias("weight")).where(
        "weight > 0"
    )
    names = top_k_distinct(
        union_by_name([candidate_names, recomputed_names]),
        [_ZONE],
        _NAME,
        MAX_NAME_EXAMPLES,
    )

    by_zone = union_by_name(
        [features.drop("names"), zone_counts(changes, weight=col("weight")), names]
    ).groupBy(_ZONE)
    totals = [zero_if_null(F.sum(name)).alias(name) for name in _COUNT_TYPES]
    return by_zone.agg(*totals, sort_array(collect_list(_NAME)).alias("names")).where(
        "poi_count_total > 0"
    )


def stream_poi_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the zone features from listings that may arrive out of order."""
    listings = arriving_listings(spark, data_dir)
    zones = load_zones(spark, data_dir)
    return maintain_features(listings, zones, scratch_path(spark, "features"))
