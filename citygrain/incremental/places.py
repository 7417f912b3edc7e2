"""A stored table of places that is updated incrementally from later exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, floor, lit

from citygrain.operators.columns import union_with_source_index
from citygrain.operators.ranking import keep_first
from citygrain.plans.places import (
    PLACE_KEYS,
    PLACE_TYPES,
    filter_city_listings,
    deduplicate_places,
)
from citygrain.runtime import scratch_path
from citygrain.sources.places import load_later_listings, load_listings
from citygrain.sources.stored_table import ChangeId, StoredTable


def latitude_band() -> Column:
    """Return the partition key: the latitude in 0.1-degree bands.

    All listings of a place fall in the same partition, and an export of a small area touches few partitions.
    """
    return floor(col("lat_round") * 10)


class PlaceStore:
    """A deduplicated table of places that keeps the first listing of each."""

    def __init__(self, spark: SparkSession, path: str):
        schema = {"source_table": "string", **PLACE_TYPES, "in_later_export": "boolean"}
        self.table = StoredTable(spark, path, schema, latitude_band())

    def read(self) -> DataFrame:
        return self.table.read()

    def load(self, listings: DataFrame, source: str) -> None:
        """Run the initial load from the first export."""
        self.table.overwrite(
            _with_export_metadata(deduplicate_places(listings), source, later=False),
            ChangeId("load"),
        )

    def merge_export(self, listings: DataFrame, source: str) -> None:
        """Insert new places and set ``in_later_export`` on every place in ``listings``, keeping other stored values."""

        def merge_places(existing: DataFrame, updates: DataFrame) -> DataFrame:
            unioned = union_with_source_index([existing, updates], "input_no")
            return keep_first(
                unioned,
                PLACE_KEYS,
                ["input_no", "row_no"],
                in_later_export=bool_or("in_later_export"),
            )

        self.table.merge(
            _with_export_metadata(filter_city_listings(listings), source, later=True),
            merge_places,
        )


def _with_export_metadata(places: DataFrame, source: str, later: bool) -> DataFrame:
    return places.withColumns(
        {"source_table": lit(source), "in_later_export": lit(later)}
    )


def poi_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated places from both exports, flagging those that appear in the later export."""
    store = PlaceStore(spark, scratch_path(spark, "places"))
    store.load(load_listings(spark, data_dir), "poi_places")
    store.merge_export(load_later_listings(spark, data_dir), "poi_csv_records")
    return store.read().drop(*PLACE_KEYS)
