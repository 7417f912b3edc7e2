"""Deduplicate multi-line passages across the corpus with content-defined chunking.

A rolling hash over each text's line hashes determines two kinds of boundaries, both of which are
shift-invariant:

1. A *candidate range* is a maximal run in which the hash of every adjacent line pair recurs in the corpus, as in
   frequency-based chunking (Lu, Jin and Du, 2010). This isolates a repeated passage, even if it has only two lines.
2. Each range is split into *chunks* at local minima of the hash, so that partially overlapping ranges still share
   chunks. Chunks have three lines on average and at least two.

Hashes only determine boundaries. A chunk is removed if it is byte-identical to an earlier one.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from citygrain.llm.columns import (
    WORD_PATTERN,
    document_key,
    let,
    prefix_scan,
    with_results,
)
from citygrain.operators.columns import with_expensive_columns
from citygrain.runtime import Store, materialize, workspace

WINDOW_LINES = 2


def line_chunks(text: Column, window: int = WINDOW_LINES) -> Column:
    """Split text into an array of chunks, each an array of lines. Joining them with newlines restores the text."""

    def split_at(lines: Column, boundaries: Column) -> Column:
        ends = F.slice(boundaries, 2, size(boundaries) - 1)
        return transform(ends, lambda end, i: _slice_lines(lines, boundaries[i], end))

    def build_chunks(lines: Column) -> Column:
        rolling = let(
            transform(lines, lambda line: xxhash64(line)),
            lambda hashes: _rolling_hashes(hashes, window),
        )
        return let(
            let(rolling, _chunk_boundaries),
            lambda boundaries: split_at(lines, boundaries),
        )

    return let(split(text, "\n"), build_chunks)


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the ``window`` lines ending at each line."""

    def rotate_hash(i: Column, lag: int) -> Column:
        value = coalesce(get(hashes, i - lag), lit(0))
        return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))

    def hash_window(line_hash: Column, i: Column) -> Column:
        return reduce(
            lambda acc, lag: acc.bitwiseXOR(rotate_hash(i, lag)),
            range(1, window),
            line_hash,
        )

    return transform(hashes, hash_window)


def _chunk_boundaries(rolling: Column) -> Column:
    """Return chunk boundaries as line offsets, from 0 to the line count. Splits never create a single-line chunk.

    In a run of identical lines, the hash is constant and has no local minimum, so the run is split into pairs.
    """
    n_lines = size(rolling)

    def is_boundary(offset: Column) -> Column:
        prev_hash, curr_hash, next_hash = (
            get(rolling, offset + step) for step in (-2, -1, 0)
        )
        is_local_min = curr_hash < least(prev_hash, next_hash)
        # The first line's hash covers a partial window, so it differs even in a run of identical lines.
        is_pair_end = (
            ((curr_hash == prev_hash) | (offset == 2))
            & (curr_hash == next_hash)
            & (offset % 2 == 0)
        )
        return (
            (offset == 0)
            | (offset == n_lines)
            | (offset.between(2, n_lines - 2) & (is_local_min | is_pair_end))
        )

    return F.filter(sequence(lit(0), n_lines), is_boundary)


def remove_repeated_chunks(
    documents: DataFrame, window: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate chunks from each row's ``text`` and add ``n_lines`` (before removal) and ``removed_lines``.

    Among byte-identical multi-line chunks, within or across documents, only the first by ``doc_id`` and position is
    kept. No unique content is lost, and a later duplicate of a text becomes empty.

    Edge cases: null, empty and single-line texts, blank chunks and a single line among blank ones are unchanged. Rows
    with the same ID and text are treated as one document and get the same result. A null ``doc_id`` sorts last. Empty
    input returns no rows. Other columns pass through unless a count column of the same name overwrites them.
    """
    text = coalesce("text", lit(""))
    keyed = documents.select(
        document_key().alias("key"), "text", _other_columns().alias("others")
    )
    with workspace() as store:
        ranges = materialize(_find_candidate_ranges(keyed, store))

    def join_corpus(offsets: DataFrame, how: str, **computed: Column) -> DataFrame:
        """Join ``offsets``, which scale with the corpus. Both joins keep full rows to reuse one corpus shuffle."""
        return with_expensive_columns(
            keyed.join(offsets.hint("merge"), "key", how), row=col("others"), **computed
        )

    retained = _first_occurrences(
        _split_into_chunks(
            join_corpus(ranges, "inner", lines=split(text, "\n")), window
        )
    )
    # Each boundary toggles removal: lines in a candidate range are dropped unless they belong to a retained chunk.
    boundaries = (
        ranges.select("key", flatten("stretches").alias("ends"))
        .union(retained)
        .groupBy("key")
    )
    boundaries = boundaries.agg(
        sort_array(flatten(collect_list("ends"))).alias("turns")
    )

    lines = let(
        split(text, "\n"),
        lambda original: coalesce(_retained_lines(original, col("turns")), original),
    )
    n_lines = regexp_count(text, lit("\n")) + 1
    results = {
        "text": when(col("text").isNotNull(), array_join("lines", "\n")),
        "n_lines": when(text == "", 0).otherwise(col("n_lines")),
        "removed_lines": col("n_lines") - size("lines"),
    }
    return with_results(
        join_corpus(boundaries, "left", lines=lines, n_lines=n_lines),
        documents.columns,
        results,
    )


def deduplicate_chunks(documents: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove duplicate chunks and drop rows whose text was removed entirely, preserving the input columns."""
    deduplicated = remove_repeated_chunks(
        documents.select("doc_id", "text", _other_columns()), window
    )
    retained = deduplicated.where(
        (col("removed_lines") == 0) | (col("removed_lines") < col("n_lines"))
    )
    return with_results(retained, documents.columns, {"text": col("text")})


def _other_columns() -> Column:
    return struct("*").dropFields("text").alias("row")


def _slice_lines(lines: Column, start: Column, end: Column) -> Column:
    return F.slice(lines, start + 1, end - start)


def _find_candidate_ranges(texts: DataFrame, store: Store) -> DataFrame:
    """Return candidate ranges (``stretches``) as [start, end) line offsets, for each ``key`` that has any.

    Only hashes are shuffled. Recurring hashes are materialized so that AQE can split a hot key in the join.
    """
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    pairs = texts.select(
        "key",
        posexplode_outer(let(line_hashes, lambda h: _rolling_hashes(h, 2))).alias(
            "line", "pair"
        ),
    )
    pairs = pairs.where("line > 0")
    location = xxhash64("key", "line")
    recurring = store(
        pairs.groupBy("pair")
        .agg((F.min(location) != F.max(location)).alias("recurs"))
        .where("recurs")
    )
    matches = pairs.join(recurring.hint("merge"), "pair", "left_semi").groupBy("key")
    matches = matches.agg(sort_array(collect_set("line")).alias("lines"))

    def find_endpoints(step: int) -> Column:
        return F.filter(
            "lines", lambda line, i: ~get("lines", i + step).eqNullSafe(line + step)
        )

    ranges = zip_with(
        find_endpoints(-1),
        find_endpoints(1),
        lambda first, last: array(first - 1, last + 1),
    )
    return matches.select("key", ranges.alias("stretches"))


def _split_into_chunks(texts: DataFrame, window: int) -> DataFrame:
    """Split candidate ranges into chunks, each with its ``body``, line offsets (``ends``) and ``protected`` flag."""

    def extract_passage(bounds: Column) -> Column:
        lines = _slice_lines(col("lines"), bounds[0], bounds[1])
        too_short = size(F.filter(lines, lambda line: line.rlike(WORD_PATTERN))) < 2
        return struct(
            bounds[0].alias("start"),
            array_join(lines, "\n").alias("passage"),
            too_short.alias("lone"),
        )

    def build_chunk(lines: Column, relative_end: Column) -> Column:
        end = col("start") + relative_end
        return struct(
            array_join(lines, "\n").alias("body"),
            array(end - size(lines), end).alias("ends"),
        )

    def add_offsets(chunks: Column) -> Column:
        return zip_with(
            chunks, prefix_scan(transform(chunks, size), operator.add), build_chunk
        )

    df = texts.select("key", inline(transform("stretches", extract_passage)))
    df = df.select(
        "key", "lone", inline(let(line_chunks(col("passage"), window), add_offsets))
    )
    return df.select(
        "key",
        "body",
        "ends",
        (col("lone") | ~col("body").rlike(WORD_PATTERN)).alias("protected"),
    )


def _first_occurrences(chunks: DataFrame) -> DataFrame:
    """Return the ``key`` and ``ends`` of the chunks to retain.

    Chunks are grouped by a fingerprint for fast sorting and by their bytes for exact equality. Each task emits only
    its first occurrence of a chunk and the result is not joined back, so frequent chunks don't cause skew.
    """
    location = struct("key", "ends")
    grouped = chunks.groupBy(xxhash64("body"), "body", when(col("protected"), location))
    return grouped.agg(F.min(location).alias("first")).select("first.*")


def _retained_lines(lines: Column, boundaries: Column) -> Column:
    """Return lines before the first boundary, between the second and third, etc., or null if ``boundaries`` is null."""

    def take_alternate_ranges(offsets: Column) -> Column:
        starts = sequence(lit(0), size(offsets) - 2, lit(2))
        return flatten(
            transform(starts, lambda i: _slice_lines(lines, offsets[i], offsets[i + 1]))
        )

    return when(
        boundaries.isNotNull(),
        let(
            concat(array(lit(0)), boundaries, array(size(lines))), take_alternate_ranges
        ),
    )
