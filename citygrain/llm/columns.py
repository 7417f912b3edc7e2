"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    greatest,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

# ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_key() -> Column:
    """Return the join key that links operator results to documents. It sorts by ``doc_id``, nulls last.

    The text hash only disambiguates rows with duplicate or null IDs.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def with_results(
    df: DataFrame, columns: Sequence[str], results: Mapping[str, Column]
) -> DataFrame:
    """Select the caller's original ``columns`` from the ``row`` struct, along with an operator's ``results``.

    A result replaces any original column with the same name.
    """
    passthrough = {name.lower(): col("row")[name].alias(name) for name in columns}
    return df.select(
        *(
            passthrough | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine`` function.

    The stride doubles at each step, which avoids the quadratic cost of appending elements one at a time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def get_steps(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return let(values, lambda array: aggregate(get_steps(array), array, scan_step))
