from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from citygrain.llm.language import (
    BLOCK_SIZE,
    BLOCKS,
    fit_languages,
    letter_phases,
    profiles,
)
from citygrain.llm.queries import document_languages
from tests.llm.corpora import (
    SYLLABLES,
    assert_colliding_columns_unchanged,
    documents,
    make_edge_case_texts,
    generate_text,
    read_table,
    with_colliding_columns,
)
from tests.support import assert_rows

SCHEMA = "doc_id long, text string, lang string"
LABELLED = [
    (doc_id, generate_text(doc_id, 40, lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_records = [
        (None, None, "xx"),
        (900, "123", "yy"),
        (901, generate_text(0, 9), None),
    ]
    return fit_languages(
        documents(spark, LABELLED + invalid_records, SCHEMA), texts_per_language=20
    )


def test_profile_matches_dense_trigram_encoding():
    def build_dense_vector(letter: str, rotations: int) -> np.ndarray:
        phases = letter_phases(np.array([ord(letter)]))[0]
        vector = np.zeros((BLOCKS, BLOCK_SIZE))
        vector[np.arange(BLOCKS), phases % BLOCK_SIZE] = np.where(
            phases < BLOCK_SIZE, 1, -1
        )
        return np.roll(vector, rotations, axis=0)

    def bind(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        products = np.array(
            [np.append(np.convolve(*blocks), 0) for blocks in zip(left, right)]
        )
        return products[:, :BLOCK_SIZE] - products[:, BLOCK_SIZE:]

    normalized = " ab ab éc "
    trigrams = Counter(zip(normalized, normalized[1:], normalized[2:]))
    bundle = sum(
        n**0.5
        * bind(
            bind(build_dense_vector(a, 2), build_dense_vector(b, 1)),
            build_dense_vector(c, 0),
        )
        for (a, b, c), n in trigrams.items()
    )
    (profile,) = profiles(pa.array(["Ab, 12 ab\ne\N{COMBINING ACUTE ACCENT}c!"]))
    np.testing.assert_allclose(profile, bundle.ravel() / np.linalg.norm(bundle))


def test_predicts_unseen_and_edge_case_texts(spark, model):
    unseen = [(generate_text(1000, 6, lang), lang) for lang in SYLLABLES]
    mostly_german = (
        generate_text(1, 30, "en") + " " + generate_text(2, 3000, "de"),
        "de",
    )
    cases = [
        *unseen,
        *unseen,
        mostly_german,
        *[(text, "und") for text in (None, "", " \n", "42 ?!")],
    ]
    records = [(None, text, lang) for text, lang in cases] + [
        (1, text, None) for text in make_edge_case_texts()
    ]
    predicted = model.predict(
        with_colliding_columns(documents(spark, records, SCHEMA), "score")
    ).toArrow()

    assert model.languages == ("de", "en", "ru") and len(predicted) == len(records)
    assert_colliding_columns_unchanged(predicted)
    for row in predicted.to_pylist():
        assert row["lang"] in (None, row["lang_pred"]) and 0 <= row["score"] <= 1
        assert (row["lang_pred"] != "und") == any(map(str.isalpha, row["text"] or ""))


def test_rejects_unknown_scripts_and_unwanted_languages(spark, model):
    greek = "καλημέρα σε όλους τους φίλους μας"
    texts = [
        generate_text(5, 20, "en"),
        generate_text(6, 20, "ru"),
        greek,
        "12345",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    assert_rows(model.accepted(docs), enumerate(texts[:2]))
    assert_rows(model.accepted(docs, wanted=["ru"]), [(1, texts[1])])


def test_training_is_independent_of_partitioning(spark, model):
    retrained = fit_languages(
        documents(spark, LABELLED[::-1], SCHEMA).repartition(3), texts_per_language=20
    )
    np.testing.assert_array_equal(retrained.prototypes, model.prototypes)


def test_handles_empty_training_data(spark):
    empty_df = documents(spark, [], SCHEMA)
    docs = documents(spark, [(1, "word"), (2, "2")])
    empty_model = fit_languages(empty_df)
    assert empty_model.predict(empty_df).isEmpty()
    assert_rows(
        empty_model.predict(docs), [(1, "word", "und", 0.0), (2, "2", "und", 0.0)]
    )
    assert_rows(empty_model.accepted(docs), [(1, "word")])


def test_held_out_accuracy(spark, data_dir):
    predicted = (
        document_languages(spark, data_dir)
        .toPandas()
        .merge(read_table(data_dir, "documents").to_pandas())
    )
    held_out = predicted[predicted.held_out].dropna(subset=["lang", "text"])
    assert 0.1 < len(held_out) / len(predicted) < 0.3
    assert (held_out.lang == held_out.lang_pred).mean() >= 0.97
