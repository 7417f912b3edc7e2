"""Discover join keys between tables by profiling their values.

Every column is converted to each key domain its type supports: integer, hour, date, month or name. Point columns
also take the attributes of their containing polygon. Conversions that succeed for most of a column's values become
candidate join keys, and candidates from different tables are scored by value overlap.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    date_from_unix_date,
    desc,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from citygrain.functions.arithmetic import any_of, zero_if_null, sum_where
from citygrain.functions.casts import (
    parse_date,
    parse_number,
    to_number,
    to_timestamp,
    to_exact_long,
)
from citygrain.functions.dates import month_label
from citygrain.functions.geometry import parse_point
from citygrain.functions.projections import CoordinateSystem
from citygrain.functions.text import normalize_text
from citygrain.operators.columns import (
    quoted_col,
    union_by_name,
    with_expensive_columns,
)
from citygrain.operators.overlap import column_overlap
from citygrain.operators.point_in_polygon import join_within
from citygrain.plans.places import project
from citygrain.runtime import materialize
from citygrain.sources.catalog import read_input
from citygrain.sources.zones import load_zones
from citygrain.study import MODES

log = logging.getLogger(__name__)

# Minimum fraction of a column's non-null values that must parse in a domain for it to be a candidate join key.
# Nonzero parse rates below this threshold are logged.
MIN_PARSE_RATE = 0.7

_PATH_SEPARATOR = " -> "


def discover_joins(
    tables: Mapping[str, DataFrame],
    layer_crs: Mapping[str, CoordinateSystem],
    min_parse_rate: float = MIN_PARSE_RATE,
) -> DataFrame:
    """Return one row per pair of overlapping candidate join keys from different tables, ranked per table pair.

    ``layer_crs`` gives the coordinate system of each table that has ``polygons``. Coverage is the fraction of a
    column's non-null rows that have a match. The score is the geometric mean of both coverages, penalized when
    the overlap may be coincidental: few shared values, or numeric columns with dissimilar names.
    """
    value_counts = materialize(
        union_by_name(
            _distinct_column_values(name, table) for name, table in tables.items()
        )
    )
    spatial_candidates = [
        _spatial_key_candidates(value_counts, name, tables[name], crs)
        for name, crs in layer_crs.items()
    ]
    candidates = materialize(
        union_by_name([_scalar_key_candidates(value_counts), *spatial_candidates])
    )

    parse_rates = candidates.groupBy("domain", "column").agg(
        sum_where(isnotnull("value"), "rows") / F.sum("rows")
    )
    columns_by_domain = defaultdict(list)
    for domain, column, parse_rate in sorted(parse_rates.collect()):
        if parse_rate >= min_parse_rate:
            columns_by_domain[domain].append(column)
        elif parse_rate:
            log.warning(
                "Not trying %s as a %s key: only %.1f%% of it can be read so",
                column,
                domain,
                100 * parse_rate,
            )
    is_eligible = any_of(
        (col("domain") == domain) & col("column").isin(names)
        for domain, names in columns_by_domain.items()
    )
    return _rank_join_paths(
        column_overlap(candidates.where(is_eligible), columns_by_domain)
    )


def _explode_columns(df: DataFrame, table_name: str) -> Column:
    """Build a generator that emits one row per atomic column, with the value in ``text``, ``number`` or ``hour``."""

    def build_value_struct(field: StructField) -> Column:
        value = quoted_col(field.name)
        text = lit(None)
        number = lit(None)
        hour = lit(None)
        if isinstance(field.dataType, NumericType):
            number = to_exact_long(to_number(value, field.dataType))
        elif isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
            timestamp = to_timestamp(value, field.dataType)
            hour = unix_date(timestamp.cast("date")) * 24 + F.hour(timestamp)
        else:
            text = value
        return struct(
            when(value.isNotNull(), f"{table_name}.{field.name}").alias("column"),
            text.cast("string").alias("text"),
            number.cast("long").alias("number"),
            hour.cast("int").alias("hour"),
        )

    return inline(
        array(
            *[
                build_value_struct(field)
                for field in df.schema
                if isinstance(field.dataType, AtomicType)
            ]
        )
    )


def _distinct_column_values(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows per column and value in a single table scan. Later steps operate on these distinct values."""
    column_values = df.select(_explode_columns(df, table_name)).where(
        isnotnull("column")
    )
    return column_values.groupBy(*column_values.columns).agg(count("*").alias("rows"))


def _scalar_key_candidates(value_counts: DataFrame) -> DataFrame:
    text = col("text")
    date = coalesce(date_from_unix_date(floor(col("hour") / 24)), parse_date(text))
    domain_exprs = {
        "number": coalesce("number", to_exact_long(parse_number(text))),
        "hour": col("hour"),
        "date": date,
        "month": month_label(coalesce(date, parse_date(concat(text, lit("-01"))))),
        "name": when(text.rlike(r"^[^\p{L}\p{N}]*\p{L}"), normalize_text(text)),
    }
    wide_df = value_counts.select(
        "column",
        "rows",
        *[expr.cast("string").alias(domain) for domain, expr in domain_exprs.items()],
    )
    long_df = wide_df.unpivot(["column", "rows"], list(domain_exprs), "domain", "value")
    return long_df.groupBy("domain", "column", "value").agg(F.sum("rows").alias("rows"))


def _spatial_key_candidates(
    value_counts: DataFrame, layer_name: str, layer: DataFrame, crs: CoordinateSystem
) -> DataFrame:
    """Derive candidate join keys from the attributes of each point's polygon; invalid or unmatched points give null."""
    latitude, longitude = parse_point(col("text"))
    parsed = with_expensive_columns(
        value_counts.where(isnotnull("text")), latitude=latitude, longitude=longitude
    )
    point_columns = (
        parsed.where(isnotnull("latitude")).agg(collect_set("column")).first()[0]
    )
    projected = project(parsed.where(col("column").isin(point_columns)), crs)
    points = projected.select(col("column").alias("via"), "rows", "x", "y")
    attributes = [
        field.name for field in layer.schema if isinstance(field.dataType, AtomicType)
    ]
    shapes = layer.select(
        "polygons", *[quoted_col(column).cast("string") for column in attributes]
    )
    point_attributes = join_within(points, shapes, "left").unpivot(
        ["via", "rows"], attributes, "attribute", "text"
    )
    return _scalar_key_candidates(
        point_attributes.select(
            concat("via", lit(f"{_PATH_SEPARATOR}{layer_name}."), "attribute").alias(
                "column"
            ),
            "rows",
            "text",
            lit(None).cast("long").alias("number"),
            lit(None).cast("int").alias("hour"),
        )
    )


def _name_similarity(left_name: Column, right_name: Column) -> Column:
    """Return the trigram Jaccard similarity of two column names."""
    left_trigrams, right_trigrams = (
        regexp_extract_all(lower(substring_index(name, ".", -1)), lit("(?=(.{3}))"))
        for name in (left_name, right_name)
    )
    return zero_if_null(
        try_divide(
            size(array_intersect(left_trigrams, right_trigrams)),
            size(array_union(left_trigrams, right_trigrams)),
        )
    )


def _rank_join_paths(overlap: DataFrame) -> DataFrame:
    left = col("left_column")
    right = col("right_column")
    coverage = col("matched_rows") / col("left_rows")
    pairs = (
        overlap.where(col("shared_distinct") > 0)
        .groupBy(
            least(left, right).alias("left"),
            greatest(left, right).alias("right"),
            "domain",
            "shared_distinct",
        )
        .agg(
            F.max(when(left < right, coverage)).alias("left_coverage"),
            F.max(when(left > right, coverage)).alias("right_coverage"),
            bool_and(col("left_rows") == col("left_distinct")).alias("both_unique"),
        )
    )
    # Unrelated integer ranges and row counters often overlap by chance, so numeric keys need more evidence.
    name_score = when(col("both_unique"), 0.0).otherwise(
        _name_similarity(col("left"), col("right"))
    )
    confidence = when(
        col("domain") == "number", 0.25 + 0.75 * sqrt(name_score)
    ).otherwise(1.0)
    score = (
        confidence
        * sqrt(col("left_coverage") * col("right_coverage"))
        * (1 - 1 / sqrt("shared_distinct"))
    )

    paths = pairs.select(
        *[
            split(side, r"\.", 2)[position].alias(f"{side}_{part}")
            for side in ("left", "right")
            for position, part in enumerate(("table", "key"))
        ],
        col("domain").alias("read_as"),
        "shared_distinct",
        "left_coverage",
        "right_coverage",
        score.alias("score"),
    ).where(col("left_table") != col("right_table"))
    table_pair_window = Window.partitionBy("left_table", "right_table")
    rank_window = table_pair_window.orderBy(
        desc("score"), "left_key", "right_key", "read_as"
    )
    return paths.withColumn("path_rank", row_number().over(rank_window))


def join_path_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the casts, time roll-ups and spatial lookups needed to join trips, places, zones and weather."""
    table_names = [
        *[f"{mode}_trips" for mode in MODES],
        "poi_places",
        "taxi_zones",
        "weather_observations",
    ]
    tables = {name: read_input(spark, data_dir, name) for name in table_names}
    return discover_joins(tables, {"taxi_zones": load_zones(spark, data_dir).system})
