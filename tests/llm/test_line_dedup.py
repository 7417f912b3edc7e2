from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

from citygrain.llm.line_dedup import (
    line_chunks,
    remove_repeated_chunks,
    deduplicate_chunks,
)
from citygrain.llm.queries import texts_without_repeats
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    documents,
    make_edge_case_texts,
    generate_text,
    read_table,
    with_colliding_columns,
)
from tests.support import assert_rows, evaluate


def lines(start_seed: int, count: int) -> list[str]:
    return [generate_text(seed, 5) for seed in range(start_seed, start_seed + count)]


def split_into_chunks(texts: list[str]) -> list[list[str]]:
    """Split each text between every pair of adjacent lines that occurs only once in the corpus."""
    pair_counts = Counter(pair for text in texts for pair in pairwise(text.split("\n")))
    results = []
    for text in texts:
        runs = [text.split("\n")[:1]]
        for pair in pairwise(text.split("\n")):
            if pair_counts[pair] == 1:
                runs.append([])
            runs[-1].append(pair[1])
        results.append(["\n".join(run) for run in runs])
    return results


def brute_force(spark, records: list[tuple]) -> list[tuple]:
    """Scan the corpus in order and drop every multi-line chunk that has already been seen."""
    runs = split_into_chunks([text or "" for _, text in records])
    multiline_runs = sorted(
        {
            run
            for doc_runs in runs
            for run in doc_runs
            if sum(bool(line.strip()) for line in run.split("\n")) > 1
        }
    )
    chunks_by_run = dict(
        zip(multiline_runs, evaluate(spark, line_chunks, multiline_runs))
    )
    seen, results = set(), []
    for (doc_id, text), doc_runs in zip(records, runs):
        retained_lines = []
        for run in doc_runs:
            if run not in chunks_by_run:
                retained_lines += run.split("\n")
            for chunk in map(tuple, chunks_by_run.get(run, ())):
                if not "".join(chunk).strip() or chunk not in seen:
                    retained_lines += chunk
                seen.add(chunk)
        n_lines = (text or "").count("\n") + 1
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                n_lines if text else 0,
                n_lines - len(retained_lines),
            )
        )
    return results


def test_chunks_cover_text_and_are_shift_resistant(spark):
    passage = lines(0, 300)
    texts = [
        "\n".join(doc_lines)
        for doc_lines in (passage, lines(500, 4) + passage + lines(600, 3))
    ]
    original, shifted = evaluate(spark, line_chunks, texts)
    assert (
        sum(original, []) == passage
        and min(map(len, original + shifted)) >= 2
        and 80 < len(original) < 120
    )
    assert all(chunk in shifted for chunk in original[2:-1])


def test_keeps_first_occurrence_of_duplicate_chunks(spark):
    rng, passage = random.Random(0), lines(0, 30)
    texts = [
        lines(100 * n, rng.randint(0, 5)) + passage + lines(100 * n + 50, n % 3)
        for n in range(1, 40)
    ]
    texts += [
        passage * 3,
        [line.upper() for line in passage],
        [""] * 9,
        [""] * 9,
        lines(9000, 20_000),
    ]
    texts += [
        rng.choices(["a", "b", "", "a "], k=rng.randint(1, 12)) for _ in range(100)
    ]
    records = list(enumerate(map("\n".join, texts)))
    expected = brute_force(spark, records)
    assert (
        expected[0][3] == 0
        and all(row[3] >= 20 for row in expected[1:40])
        and expected[40][3] == 0
    )
    assert_rows(remove_repeated_chunks(documents(spark, records[::-1])), expected)


def test_removes_entire_duplicate_passages_but_keeps_single_lines(spark):
    passages = [lines(100 * size, size) for size in (2, 3, 4, 17)] + [
        ["alone"],
        ["", "Heading", ""],
    ]
    records, expected = [], []
    for passage_index, passage in enumerate(passages):
        for copy_index in range(9):
            doc_id = len(records)
            prefix = lines(10_000 + 10 * doc_id, copy_index % 3)
            suffix = lines(10_005 + 10 * doc_id, copy_index // 3)
            is_retained = copy_index == 0 or passage_index >= 4
            records.append((doc_id, "\n".join(prefix + passage + suffix)))
            expected.append(
                (doc_id, "\n".join(prefix + passage * is_retained + suffix))
            )
    assert_rows(
        remove_repeated_chunks(documents(spark, records)).select("doc_id", "text"),
        expected,
    )


def test_collapses_consecutive_duplicate_lines_to_one_chunk(spark):
    text = "\n".join(["first", *["again"] * 1000, "last"])
    assert_rows(
        remove_repeated_chunks(documents(spark, [(1, text)])),
        [(1, "first\nagain\nagain\nlast", 1002, 998)],
    )


def test_text_column_is_shuffled_once(spark, tmp_path, capsys):
    documents(
        spark, [(doc_id, "\n".join(lines(doc_id, 9))) for doc_id in range(9)]
    ).write.parquet(f"{tmp_path}/docs")
    deduplicated = deduplicate_chunks(spark.read.parquet(f"{tmp_path}/docs"))
    deduplicated.collect()
    deduplicated.explain()
    final_plan = capsys.readouterr().out.split("Initial Plan")[0].splitlines()
    assert sum("FileScan" in node and "text#" in node for node in final_plan) == 1


def test_handles_edge_case_rows(spark):
    text = "\n".join(lines(0, 7))
    unchanged = [
        *enumerate(make_edge_case_texts() * 2),
        (50, text),
        (50, text),
        (50, "same id\nother text"),
    ]
    docs = with_colliding_columns(
        documents(spark, [*unchanged, (51, text), (None, text)]), "n_lines", "positions"
    )

    cleaned = remove_repeated_chunks(docs).toArrow()
    assert_colliding_columns_unchanged(cleaned)
    expected = [*[(*record, 0) for record in unchanged], (51, "", 7), (None, "", 7)]
    assert_rows(cleaned.select(["doc_id", "text", "removed_lines"]), expected)

    deduplicated = deduplicate_chunks(docs).toArrow()
    assert deduplicated.column_names == docs.columns and set(
        deduplicated["n_lines"].to_pylist()
    ) == {"mine"}
    assert_rows(deduplicated.select(["doc_id", "text"]), unchanged)


def test_query_matches_brute_force(spark, data_dir):
    records = sorted(
        (row["doc_id"], row["text"])
        for row in read_table(data_dir, "documents").to_pylist()
    )
    assert_rows(texts_without_repeats(spark, data_dir), brute_force(spark, records))
