"""Small corpora and shared assertions for the tests. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from citygrain.llm.queries import PACKING_VOCABULARY
from citygrain.llm.tokenizing import vocabulary_path
from tests.support import table

needs_vocabularies = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

SYLLABLES = {
    "de": ("sch", "ung", "keit", "ver", "ü", "ein", "lich", "zu"),
    "en": ("th", "ing", "er", "wh", "ly", "an", "ou", "ed"),
    "ru": ("ст", "ов", "ни", "про", "ка", "ть", "ре", "я"),
}

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "size",
    "draw",
    "origin",
    "name",
    "position",
    "node",
    "label",
    "lines",
    "count",
    "a.b",
)


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_near_duplicate(text: str, num_edits: int, rng: random.Random) -> str:
    """Return a synthetic near duplicate of ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"typo{rng.getrandbits(30)}"
    return " ".join(words)


def make_edge_case_texts() -> list[str | None]:
    return [
        None,
        "",
        " \n\t ",
        "x",
        "42 ?!",
        "naïve 中文 \N{GRINNING FACE}\x00",
        "a" * 5000,
        generate_text(-1, 30_000),
    ]


def documents(
    spark: SparkSession,
    records: Iterable[tuple],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return table(spark, schema, records)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys((*COLLIDING_COLUMNS, *extra_columns), lit("mine"))
    )


def assert_colliding_columns_unchanged(result: pa.Table) -> None:
    assert {
        value for name in COLLIDING_COLUMNS for value in result[name].to_pylist()
    } == {"mine"}


def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def run_reference_sql(statement: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return connection.sql(statement).to_arrow_table()


def expected_pieces(records: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_VOCABULARY))
    pieces = []
    for doc_id, text in records:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, (start, end) in enumerate(
            pairwise([0, *range(len(token_ids), 0, -capacity)[::-1]])
        ):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return pieces


def assert_contiguous(placements: list[tuple], capacity: int) -> int:
    """Assert that sequences are consecutively numbered, have no gaps or overlaps, and fit within ``capacity``.

    ``placements`` contains ``(sequence_id, offset, length)`` tuples. Returns the number of sequences.
    """
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*slots) for slots in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)
