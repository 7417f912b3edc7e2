"""Read and write Parquet or CSV tables, inferring the format from the file extension."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    monotonically_increasing_id,
    struct,
    when,
)

from citygrain.functions.casts import NUMBER_PATTERN, parse_number
from citygrain.operators.columns import quoted_col
from citygrain.sources import filesystem

# CSV values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")

# RFC 4180: quotes are escaped by doubling, and surrounding whitespace is part of the field.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FORMATS = ("parquet", "csv")

# With a nullValue that never occurs, Spark reads unquoted empty fields as null and quoted ones as empty strings.
_CSV_READ_OPTIONS = {**CSV_DIALECT, "header": "true", "nullValue": "\x00"}
_INTEGER_PATTERN = r"^\s*[+-]?\d{1,18}\s*\z"

# Spark's minimum split size is 4 MiB, but 128 KiB of compressed text is already enough to justify a task.
_MIN_SPLIT_BYTES = 4 * 2**20
_TEXT_BYTES_PER_TASK = 2**17


def suffix_of(path: str) -> str:
    return PurePosixPath(path).suffix.lower()


def read_csv_text(
    spark: SparkSession,
    path: str | list[str],
    verbatim: Collection[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV with a header as string columns. Missing-value tokens become null, except in ``verbatim`` columns.

    Multiline CSV files are not splittable; pass ``multi_line=False`` for large files that are known to have no
    line breaks inside quoted fields.
    """
    raw_df = spark.read.options(**_CSV_READ_OPTIONS, multiLine=multi_line).csv(path)
    return raw_df.select(
        [
            (
                quoted_col(name)
                if name in verbatim
                else nullify_missing_tokens(quoted_col(name)).alias(name)
            )
            for name in raw_df.columns
        ]
    )


def nullify_missing_tokens(column: Column) -> Column:
    return when(~column.isin(*MISSING_TOKENS), column)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    verbatim: Collection[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV as typed columns. Columns not in ``types`` need an extra pass to infer long, double or string."""
    raw_df = read_csv_text(spark, path, verbatim, multi_line)
    column_types = {**dict.fromkeys(verbatim, "string"), **(types or {})}
    column_types |= _infer_types(
        raw_df, [name for name in raw_df.columns if name not in column_types]
    )
    return raw_df.select(
        [
            _cast_field(quoted_col(name), column_types[name]).alias(name)
            for name in raw_df.columns
        ]
    )


def _infer_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """Infer column types. Spark's schema inference would treat a numeric column containing ``NA`` as a string."""

    def infer_type(column: Column) -> Column:
        return (
            when(bool_and(column.rlike(_INTEGER_PATTERN)), "bigint")
            .when(bool_or(~column.rlike(NUMBER_PATTERN)), "string")
            .otherwise("double")
        )

    return (
        dict(
            zip(
                columns,
                df.agg(*[infer_type(quoted_col(name)) for name in columns]).first(),
            )
        )
        if columns
        else {}
    )


def _cast_field(column: Column, data_type: str) -> Column:
    if data_type == "double":
        return parse_number(column)
    if data_type in ("int", "bigint"):
        return coalesce(
            column.try_cast(data_type), parse_number(column).try_cast(data_type)
        )
    return column.try_cast(data_type)


def read_table(
    spark: SparkSession,
    path: str,
    csv_types: Mapping[str, str] | None = None,
    verbatim: Collection[str] = (),
    file_format: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a table as ``file_format``, defaulting to Parquet for ``.parquet`` (case-insensitive) and CSV otherwise."""
    if _resolve_format(path, file_format, "csv") == "parquet":
        return spark.read.parquet(path)
    return read_csv(spark, path, csv_types, verbatim, multi_line)


def _resolve_format(path: str, file_format: str | None, default: str) -> str:
    if file_format and file_format not in FORMATS:
        raise ValueError(f"Unknown format {file_format}; choose from {list(FORMATS)}")
    return file_format or next(
        (name for name in FORMATS if suffix_of(path) == f".{name}"), default
    )


def write_table(
    table: DataFrame,
    path: str,
    default_format: str = "parquet",
    file_format: str | None = None,
) -> DataFrame:
    """Overwrite ``path`` with ``table`` and return a DataFrame that reads the written data.

    The format is taken from ``file_format``, then the file extension, then ``default_format``.
    """
    output_format = _resolve_format(path, file_format, default_format)
    writer = table.write.mode("overwrite").format(output_format)
    reader = table.sparkSession.read.schema(table.schema).format(output_format)
    if output_format == "csv":
        writer = writer.options(**CSV_DIALECT, header=True)
        reader = reader.options(**_CSV_READ_OPTIONS, multiLine=True)
    writer.save(path)
    return reader.load(path)


def repartition_small_scan(df: DataFrame, path: str) -> DataFrame:
    """Repartition a raw text table that has too few input splits to use every core. Larger tables are not shuffled."""
    spark = df.sparkSession
    size_bytes = filesystem.size(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _TEXT_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions >= 2 * max(1, size_bytes / _MIN_SPLIT_BYTES)
        else df
    )


def with_file_order(df: DataFrame, column_name: str = "row_no") -> DataFrame:
    """Add a sort key that orders a file scan by file path and row position, unless the column already exists.

    Call this directly on the scan, before any shuffle, so that recomputing a split after executor loss produces
    the same values.
    """
    if column_name in df.columns:
        return df
    metadata = df.metadataColumn("_metadata")
    return df.withColumn(
        column_name,
        struct(
            metadata["file_path"].alias("file"),
            metadata["file_block_start"].alias("split"),
            monotonically_increasing_id().alias("row"),
        ),
    )
