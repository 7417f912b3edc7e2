from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from citygrain.llm.exact_dedup import find_exact_duplicates
from citygrain.llm.queries import exact_copy_groups
from citygrain.llm.sql_definitions import EXACT_COPY_GROUPS
from tests.llm.corpora import (
    run_reference_sql,
    documents,
    make_edge_case_texts,
    read_table,
    with_colliding_columns,
)
from tests.support import assert_tables_match, assert_rows


def brute_force(records: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            member[2],
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for rank, member in enumerate(sorted(group))
    ]


def test_distinguishes_texts_by_block_order_and_count(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab ", k=rng.randint(0, 14))) for _ in range(1500)]
    records = list(
        enumerate(
            [*texts, *["ab ba\nabab"] * 700, *["ab" * count for count in range(9)]]
        )
    )
    assert_rows(
        find_exact_duplicates(documents(spark, records), block_chars=2, buckets=3),
        brute_force(records),
    )


@pytest.mark.parametrize("texts", [make_edge_case_texts(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, texts):
    variants = [f"\x0b{text}\r\n" for text in texts if text] + [
        f"{text[:-1]}\xa0" for text in texts if text
    ]
    records = list(enumerate(texts + variants, -3))
    records += (
        records[2:6]
        + [(None, text) for text in texts[:4]]
        + [(0, text) for text in texts[4:6]]
    )
    result = find_exact_duplicates(
        with_colliding_columns(documents(spark, records), "kept"), block_chars=1 << 15
    )
    assert_rows(result, brute_force(records))


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql(
        EXACT_COPY_GROUPS, documents=read_table(data_dir, "documents")
    )
    assert_tables_match(exact_copy_groups(spark, data_dir), expected)
