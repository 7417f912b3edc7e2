"""Handle schema drift by aligning DataFrames to a common schema."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, DataType, StructType


def quoted_col(name: str) -> Column:
    """Reference a top-level column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def harmonize_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rename columns using ``aliases``, which maps each canonical name to its lowercase variants.

    Raises ``ValueError`` if two columns map to the same name, since picking either would silently lose data.
    """
    targets = {
        alias: target for target, variants in aliases.items() for alias in variants
    }
    renamed = [targets.get(name.lower(), name) for name in df.columns]
    for target in aliases:
        sources = [
            source for source, name in zip(df.columns, renamed) if name == target
        ]
        if len(sources) > 1:
            raise ValueError(f"Columns {sources} all map to {target}")
    return df.toDF(*renamed)


def select_available(df: DataFrame, candidates: Iterable[str]) -> DataFrame:
    """Select the ``candidates`` that exist in ``df`` (case-sensitive), in the order given."""
    return df.select([name for name in candidates if name in df.columns])


def conform_to_schema(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``dtypes`` in order, filling missing columns with nulls of the given type."""
    return df.select(
        [
            name if name in df.columns else lit(None).cast(dtype).alias(name)
            for name, dtype in dtypes.items()
        ]
    )


def resolve_key(df: DataFrame, key_col: str, alias: str) -> DataFrame:
    """Rename ``key_col`` to ``alias``, falling back to the first case-insensitive match."""
    names = df.columns
    matches = [
        index for index, name in enumerate(names) if name.lower() == key_col.lower()
    ]
    if not matches:
        raise ValueError(f"No {key_col} column, in any case, among {names}")
    key_index = names.index(key_col) if key_col in names else matches[0]
    return df.toDF(*names[:key_index], alias, *names[key_index + 1 :])


def derive_date(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Add ``date`` from the first local timestamp column in ``candidates`` that exists, or null if none does.

    The source is chosen from the schema, with no per-row fallback: a null in that column gives a null date.
    """
    source = next((col(name) for name in candidates if name in df.columns), lit(None))
    return df.withColumn("date", source.cast("date"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates, widening numeric types and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_index(
    dfs: Iterable[DataFrame], index_col: str = "input_no"
) -> DataFrame:
    """Apply ``union_by_name``, adding a column with the 1-based index of each row's source DataFrame."""
    return union_by_name(
        df.withColumn(index_col, lit(index)) for index, df in enumerate(dfs, 1)
    )


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that are expensive to compute, such as parsed text.

    Catalyst inlines a projected expression into every filter on it, so ten rules on parsed JSON would parse it ten
    times. Passing the columns through a single-row generator blocks this predicate pushdown.
    """
    passthrough_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in columns
    ]
    return df.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small constant DataFrame, such as a report's required cells, without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(0, 1, numPartitions=1).select(
        inline(from_json(lit(records), ArrayType(struct_type)))
    )


def empty_table(spark: SparkSession, dtypes: Mapping[str, str | DataType]) -> DataFrame:
    """Build an empty DataFrame that the optimizer prunes from any union or join."""
    return (
        spark.range(0)
        .select([lit(None).cast(dtype).alias(name) for name, dtype in dtypes.items()])
        .limit(0)
    )
