"""A stored master table that is updated incrementally as its facts, features and weather change."""

from __future__ import annotations

from collections.abc import Collection
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrain.functions.dates import month_label
from citygrain.incremental.facts import FactStore
from citygrain.incremental.places import PlaceStore
from citygrain.incremental.weather import WeatherStore
from citygrain.operators.columns import union_by_name
from citygrain.operators.filters import in_year
from citygrain.operators.reshape import join_dimension
from citygrain.plans.facts import FACT_TYPES, ZONE_DATE
from citygrain.plans.features import FEATURE_TYPES, zone_features
from citygrain.plans.master import enrich_facts, metric_pairs, pivot_facts
from citygrain.plans.places import assign_zones
from citygrain.plans.weather import WEATHER_TYPES, filter_by_station
from citygrain.runtime import materialize, materialized, run_concurrently, scratch_path
from citygrain.sources import filesystem
from citygrain.sources.catalog import read_input
from citygrain.sources.places import load_later_listings, load_listings
from citygrain.sources.stored_table import StoredTable
from citygrain.sources.trip_records import reissues_harmonized
from citygrain.sources.trips import load_trips
from citygrain.sources.weather import load_observations
from citygrain.sources.zones import ZoneLayer, load_zones
from citygrain.study import CITY_STATION, YEAR, get_year_bounds


class MasterStore:
    """The master table, partitioned by month, and the feature and weather dimensions used to enrich new rows.

    All methods are idempotent, so they are safe to retry after a failure, and may be called from multiple threads.
    The dimension tables are stored under ``context_path``, which defaults to ``path``.
    """

    def __init__(self, spark: SparkSession, path: str, context_path: str | None = None):
        dim_path = context_path or path
        key_types = {key: FACT_TYPES[key] for key in ZONE_DATE}
        metric_types = {
            f"{metric}_{mode}": FACT_TYPES[metric] for metric, mode in metric_pairs()
        }
        self.table = StoredTable(
            spark,
            f"{path}/rows",
            {**key_types, **metric_types, **FEATURE_TYPES, **WEATHER_TYPES},
            month_label("date"),
        )
        self._features = StoredTable(
            spark, f"{dim_path}/features", {"taxi_zone_id": "bigint", **FEATURE_TYPES}
        )
        self._weather = StoredTable(
            spark, f"{dim_path}/weather", {"date": "date", **WEATHER_TYPES}
        )
        self._writing = Lock()

    def read(self) -> DataFrame:
        return self.table.read()

    def upsert_facts(self, wide_facts: DataFrame) -> None:
        """Enrich ``wide_facts`` and upsert them by zone and date."""
        with self._writing:
            self.table.upsert(self._with_context(wide_facts), ZONE_DATE)

    def replace_facts(self, wide_facts: DataFrame, months: Collection[str]) -> None:
        """Overwrite the partitions for ``months`` with the enriched ``wide_facts``."""
        with self._writing:
            self.table.replace(self._with_context(wide_facts), months)

    def replace_features(self, features: DataFrame) -> None:
        """Overwrite the zone feature dimension and refresh all existing master rows."""
        with self._writing:
            self._features.overwrite(features)
            self._rejoin(self._features, "taxi_zone_id", self.table.partitions())

    def upsert_weather(self, daily_weather: DataFrame) -> None:
        """Upsert into the weather dimension by date and refresh the affected master partitions."""
        with materialized(
            daily_weather.select(*self._weather.types)
        ) as updates, self._writing:
            months = set(self.table.partitions_of(updates)) & set(
                self.table.partitions()
            )
            self._weather.overwrite(
                self._weather.read()
                .join(updates, "date", "left_anti")
                .union(updates)
                .coalesce(1)
            )
            self._rejoin(self._weather, "date", months)

    def refresh(self, months: Collection[str]) -> None:
        """Rejoin the rows in ``months`` to the dimension tables after another store has updated those tables."""
        self.replace_facts(
            self.table.read(months).drop(*FEATURE_TYPES, *WEATHER_TYPES), months
        )

    def _with_context(self, wide_facts: DataFrame) -> DataFrame:
        return enrich_facts(wide_facts, self._features.read(), self._weather.read())

    def _rejoin(
        self, dimension: StoredTable, key: str, months: Collection[str]
    ) -> None:
        if months:
            stale_cols = [name for name in dimension.types if name != key]
            self.table.replace(
                join_dimension(
                    self.table.read(months).drop(*stale_cols), dimension.read(), key
                ),
                months,
            )


class YearlyMasters:
    """One master table per year, created when that year's first facts arrive. All years share the dimension tables.

    The methods mirror those of ``MasterStore`` and are also idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._context = MasterStore(spark, path)
        self._writing = Lock()
        self.of_year = cache(
            lambda year: MasterStore(spark, f"{path}/years/{year}", context_path=path)
        )

    def years(self) -> list[int]:
        return [
            int(name)
            for name in filesystem.list_names(self.spark, f"{self.path}/years")
        ]

    def read(self) -> DataFrame:
        """Return the union of all years, with a ``study_year`` column."""
        stores = [self._context, *map(self.of_year, self.years())]
        return union_by_name(store.read() for store in stores).select(
            F.year("date").alias("study_year"), "*"
        )

    def upsert_facts(self, wide_facts: DataFrame) -> None:
        with materialized(wide_facts) as updates, self._writing:
            for (year,) in updates.select(F.year("date")).distinct().collect():
                self.of_year(year).upsert_facts(updates.where(in_year("date", year)))

    def replace_features(self, features: DataFrame) -> None:
        with self._writing:
            self._context.replace_features(features)
            for store in map(self.of_year, self.years()):
                store.refresh(store.table.partitions())

    def upsert_weather(self, daily_weather: DataFrame) -> None:
        with materialized(daily_weather) as updates, self._writing:
            self._context.upsert_weather(updates)
            revised_months = set(self._context.table.partitions_of(updates))
            for store in map(self.of_year, self.years()):
                if months := revised_months & set(store.table.partitions()):
                    store.refresh(months)


class Warehouse:
    """A master table and its upstream fact, place and weather stores.

    The three update types are independent: each can be applied alone, in any order, and retried after a failure.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zones: ZoneLayer,
        year: int = YEAR,
        station: str = CITY_STATION,
    ):
        self.spark = spark
        self.zones = zones
        self.station = station
        self.facts = FactStore(spark, f"{path}/facts", year)
        self.places = PlaceStore(spark, f"{path}/places")
        self.weather = WeatherStore(spark, f"{path}/weather")
        self.master = MasterStore(spark, f"{path}/master")

    def load(
        self,
        trips: DataFrame,
        listings: DataFrame,
        source: str,
        observations: DataFrame,
    ) -> None:
        """Run the initial load of all stores and build the master table."""

        def load_places() -> None:
            self.places.load(listings, source)
            self._publish_features()

        def load_weather() -> None:
            self.weather.load(observations)
            self._publish_weather()

        run_concurrently(
            self.spark, [load_places, load_weather, partial(self.facts.load, trips)]
        )
        self._publish_facts(self.facts.read(), self.facts.table.partitions())

    def apply_reissues(self, trips: DataFrame) -> None:
        self.facts.reissue(trips, on_change=self._publish_facts)

    def apply_export(self, listings: DataFrame, source: str) -> None:
        self.places.merge_export(listings, source)
        self._publish_features()

    def apply_responses(self, responses: DataFrame) -> None:
        self.weather.revise(responses)
        self._publish_weather()

    def _publish_facts(self, facts: DataFrame, months: list[str]) -> None:
        self.master.replace_facts(pivot_facts([facts], metric_pairs()), months)

    def _publish_features(self) -> None:
        self.master.replace_features(
            materialize(zone_features(assign_zones(self.places.read(), self.zones)))
        )

    def _publish_weather(self) -> None:
        self.master.upsert_weather(
            filter_by_station(
                self.weather.read(), self.station, *get_year_bounds(self.facts.year)
            )
        )


def master_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table after applying the reissued trips, the later place export and the revised weather."""
    warehouse = Warehouse(
        spark, scratch_path(spark, "warehouse"), load_zones(spark, data_dir)
    )
    warehouse.load(
        load_trips(spark, data_dir),
        load_listings(spark, data_dir),
        "poi_places",
        load_observations(spark, data_dir),
    )
    update_tasks = [
        lambda: warehouse.apply_reissues(reissues_harmonized(spark, data_dir)),
        lambda: warehouse.apply_export(
            load_later_listings(spark, data_dir), "poi_csv_records"
        ),
        lambda: warehouse.apply_responses(
            read_input(spark, data_dir, "weather_responses")
        ),
    ]
    run_concurrently(spark, update_tasks)
    return warehouse.master.read()
