"""A stored table of daily weather per station that is updated incrementally from later API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from citygrain.functions.dates import month_label
from citygrain.operators.columns import conform_to_schema
from citygrain.operators.filters import all_not_null
from citygrain.operators.ranking import keep_last
from citygrain.plans.weather import (
    STATION_DAY_KEYS,
    WEATHER_TYPES,
    latest_per_day,
    sanitize_observations,
)
from citygrain.runtime import scratch_path
from citygrain.sources.catalog import read_input
from citygrain.sources.stored_table import ChangeId, StoredTable
from citygrain.sources.weather import load_observations, parse_responses

_ARRIVAL_ORDER_TYPES = {"response_no": "bigint", "record_pos": "int"}


class WeatherStore:
    """Sanitized weather, partitioned by month. Each row records its arrival order (null for the initial load)."""

    def __init__(self, spark: SparkSession, path: str):
        schema = {
            "station": "string",
            "date": "date",
            **WEATHER_TYPES,
            **_ARRIVAL_ORDER_TYPES,
        }
        self.table = StoredTable(spark, path, schema, month_label("date"))

    def read(self) -> DataFrame:
        return self.table.read().drop("record_pos")

    def load(self, observations: DataFrame) -> None:
        """Run the initial load from ``observations``."""
        daily_weather = latest_per_day(observations.where(isnotnull("date")))
        self.table.overwrite(
            conform_to_schema(daily_weather, self.table.types), ChangeId("load")
        )

    def revise(self, responses: DataFrame) -> None:
        """Upsert the records from parseable responses.

        The latest record for each station and date is kept, even if responses are applied out of order.
        """
        records, _ = parse_responses(responses)
        self.table.merge(
            sanitize_observations(records.where(all_not_null(STATION_DAY_KEYS))),
            lambda existing, updates: keep_last(
                existing.unionByName(updates),
                STATION_DAY_KEYS,
                list(_ARRIVAL_ORDER_TYPES),
            ),
        )


def weather_refetch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the later responses and return the weather for all stations, with each revised row's ``response_no``."""
    store = WeatherStore(spark, scratch_path(spark, "weather"))
    store.load(load_observations(spark, data_dir))
    store.revise(read_input(spark, data_dir, "weather_responses"))
    return store.read()
