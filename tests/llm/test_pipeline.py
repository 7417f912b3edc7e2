from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    assert_contiguous,
    documents,
    make_near_duplicate,
    expected_pieces,
    needs_vocabularies,
    make_edge_case_texts,
    generate_text,
    with_colliding_columns,
)
from tests.support import arrow_table, assert_rows, rows

pytestmark = needs_vocabularies

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_data_folder(path, records: list[tuple]) -> str:
    pq.write_table(arrow_table(SCHEMA, records), path / "documents.parquet")
    return str(path)


@pytest.fixture
def records() -> list[tuple]:
    boilerplate = "\n".join(generate_text(seed, 6) for seed in range(100, 120))
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(30)}
    texts |= {
        30: f"{generate_text(30, 50)}\n{boilerplate}",
        31: f"{generate_text(31, 50)}\n{boilerplate}",
        32: f"{generate_text(30, 50)}\n{boilerplate}",
    }
    texts |= {
        33: make_near_duplicate(texts[0], 2, random.Random(0)),
        34: "καλημέρα σε όλους τους φίλους μας",
    }
    labelled = [
        (
            doc_id,
            text,
            "en" if doc_id < 30 else None,
            ["a", "b", None][doc_id % 3],
            None,
        )
        for doc_id, text in texts.items()
    ]
    edge_cases = [
        (doc_id, text, None, "a", None)
        for doc_id, text in enumerate(make_edge_case_texts(), 40)
    ]
    return [
        *labelled,
        *edge_cases,
        labelled[1],
        (None, generate_text(50, 40), None, None, None),
    ]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, records):
    input_dir = write_data_folder(tmp_path, records)
    docs_df = with_colliding_columns(documents(spark, records, SCHEMA))
    results = []
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, input_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(docs_df.toArrow())
    *intermediates, packed = results
    for result in intermediates:
        assert result.column_names == columns
        assert_colliding_columns_unchanged(result)

    lang_filtered, cleaned, deduplicated, mixed = (
        Counter(result["doc_id"].to_pylist()) for result in intermediates
    )
    assert set(range(34)) | {47, None} <= set(lang_filtered) and not {
        34,
        40,
        41,
        42,
        44,
    } & set(lang_filtered)
    assert lang_filtered - cleaned == Counter([32])
    lengths = dict(rows(intermediates[1].select(["doc_id", "n_chars"])))
    assert lengths[31] < 0.7 * lengths[30] and lengths[30] == len(records[30][1])
    assert cleaned - deduplicated == Counter([33, 1])
    assert set(mixed) <= set(deduplicated) and max(mixed.values()) == 3

    pieces = packed.select(["doc_id", "piece", "start", "length", "ids"])
    assert_rows(
        pieces, expected_pieces(rows(intermediates[3].select(["doc_id", "text"])), 2048)
    )
    assert_contiguous(rows(packed.select(["sequence_id", "offset", "length"])), 2048)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_data_folder(tmp_path, []))
    assert result_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        result_df.columns
    )
