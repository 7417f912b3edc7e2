"""All addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from citygrain.llm.boosting import ExampleCounts, fit_trees
from citygrain.llm.pii import fit_span_model
from citygrain.llm.pii_examples import generate_synthetic_texts
from citygrain.llm.pii_spans import KINDS
from citygrain.llm.queries import personal_data
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    documents,
    make_edge_case_texts,
    read_table,
    with_colliding_columns,
)
from tests.support import assert_rows, rows, table


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_texts(spark, 6000))


def test_strict_spans_match_reference_regexes(spark, model):
    fragments = [
        "b@c.d",
        "10.0.0.1",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+49 30 123456",
    ]
    fragments += "a@.-_+ ()1\n\N{GRINNING FACE}"
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)
    ] + make_edge_case_texts()[:6]
    for _, text, spans in rows(model.find(documents(spark, enumerate(texts)))):
        assert [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["strict"]
        ] == find_reference_spans(text)


def test_redacts_obfuscated_pii_and_preserves_non_pii(spark, model):
    cases = {
        "Call (212) 555-0187 or 030 1234567.": "Call <PHONE> or <PHONE>.",
        "write jane [at] example [dot] org today": "write <EMAIL> today",
        "host 2001:db8::8a2e:370:7334 and 10[.]0[.]0[.]7 at 12:30:45": "host <IP> and <IP> at 12:30:45",
        "\N{BYTE ORDER MARK}é josé@example.com 4111 1111 1111 1112": "\N{BYTE ORDER MARK}é <EMAIL> <CARD>",
        "\N{GRINNING FACE} root@10.0.0.1 \N{GRINNING FACE}": "\N{GRINNING FACE} <EMAIL> \N{GRINNING FACE}",
        "a@b.cd " * 3000: "<EMAIL> " * 3000,
    }
    non_pii_texts = [
        "On 2024-03-05 we shipped order 4929123456781234 for 1.234.567 eur",
        "pi is 3.14159265358979, ISBN 978-3-16-148410-0, 1990-1995",
        "7" * 200_000,
        "x" * 200_000 + "@",
        *make_edge_case_texts(),
    ]
    records = [*enumerate([*cases, *non_pii_texts]), (None, "a@b.cd"), (None, "a@b.cd")]
    actual = model.redact(
        with_colliding_columns(
            documents(spark, records), "spans", "candidates", "strict"
        )
    ).toArrow()
    assert_colliding_columns_unchanged(actual)
    expected = [
        *enumerate([*cases.values(), *non_pii_texts]),
        (None, "<EMAIL>"),
        (None, "<EMAIL>"),
    ]
    assert_rows(actual.select(["doc_id", "text"]), expected)


def test_recall_and_precision_on_unseen_sentences(spark, model):
    sentences_df = generate_synthetic_texts(spark, 800, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    recall_hits, precision_hits = [], []
    for _, gold_spans, spans in rows(model.find(sentences_df)):
        for gold in gold_spans:
            recall_hits.append(
                any(
                    span["start"] <= gold["start"] and gold["end"] <= span["end"]
                    for span in spans
                )
            )
        # Strict spans are rule-based and always kept, even false positives like "icon@2x.png", so score only the rest.
        for span in (span for span in spans if not span["strict"]):
            precision_hits.append(
                any(
                    span["start"] < gold["end"] and gold["start"] < span["end"]
                    for gold in gold_spans
                )
            )
    assert np.mean(recall_hits) > 0.9 and np.mean(precision_hits) > 0.9


def test_scan_plan_has_no_shuffle_or_python_udf(spark, model, capsys):
    spans_df = model.find(documents(spark, []))
    spans_df.explain("extended")
    assert spans_df.isEmpty() and not re.search(
        "Exchange|Repartition|Python|Join", capsys.readouterr().out
    )


def test_boosted_trees_are_calibrated_and_match_generated_sql(spark):
    features = np.array([(a, b) for a in range(4) for b in range(4)])
    true_probs = np.where((features[:, 0] > 1) == (features[:, 1] > 0), 0.9, 0.2)
    train, held_out = (
        ExampleCounts(
            features,
            np.full(16, 2000),
            np.random.default_rng(seed).binomial(2000, true_probs),
        )
        for seed in (0, 1)
    )
    trees = fit_trees(train, trees=3).calibrated(held_out)
    np.testing.assert_allclose(trees.probabilities(features), true_probs, atol=0.03)
    assert trees.best_threshold(held_out) == 0.5
    sql_probs_df = table(
        spark, "x array<int>", [(row,) for row in features.tolist()]
    ).selectExpr(trees.sql("x"))
    np.testing.assert_allclose(
        np.ravel(rows(sql_probs_df)), trees.probabilities(features)
    )


def test_query_counts_and_hashes_strict_spans(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table(data_dir, "documents").to_pylist()
    }
    actual = personal_data(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert not row.spans or re.search(
            "@|[0-9]{4}|[0-9][.][0-9]+[.][0-9]", texts[row.doc_id]
        )
