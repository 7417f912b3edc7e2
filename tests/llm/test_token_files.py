from __future__ import annotations

import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from citygrain.llm.elias_fano import EliasFano, encode_ascending
from citygrain.llm.queries import PACKING_VOCABULARY, STORAGE_VOCABULARY, stored_tokens
from citygrain.llm.token_files import TokenShard, read_token_files, write_token_files
from citygrain.llm.tokenizing import Encoder, vocabulary_path
from tests.llm.corpora import (
    documents,
    needs_vocabularies,
    make_edge_case_texts,
    read_table,
    with_colliding_columns,
)
from tests.support import assert_rows

pytestmark = needs_vocabularies

FRAGMENTS = [
    *[
        "the",
        "Word",
        "'s",
        "'ll",
        "İ",
        "ß",
        "ΟΔΟΣ",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "中",
        "7",
        "<|endoftext|>",
    ],
    *" \n\t\r.,!'\x00\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{GRINNING FACE}",
]
tricky_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.just(" ") | st.characters(codec="utf-8"),
    max_size=30,
)


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def encoder_with_small_cache(name: str) -> Encoder:
    return Encoder(library_tokenizer(name).to_str(), cache_bytes=100_000)


def reference_token_ids(text: str | None, name: str = STORAGE_VOCABULARY) -> list[int]:
    return [
        *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        2,
    ]


def expected_rows(records: list[tuple]) -> list[tuple]:
    token_ids = [np.array(reference_token_ids(text), "<u4") for _, text in records]
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (record[0], offset, len(tokens), tokens.tobytes())
        for record, offset, tokens in zip(records, offsets, token_ids)
    ]


@pytest.mark.parametrize("name", [STORAGE_VOCABULARY, PACKING_VOCABULARY])
@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(tricky_texts.map("".join) | st.none(), min_size=1, max_size=8))
def test_cached_encoding_matches_full_text_tokenization(name, texts):
    encoder = encoder_with_small_cache(name)
    ((_, token_ids, offsets),) = encoder.encode(pa.array(texts, pa.string()), 2)
    assert encoder.cuts_texts
    assert [tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_encoder_skips_splitting_when_it_would_change_token_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str())
    ((_, token_ids, _),) = encoder.encode(pa.array(["one, two\nthree."]), 2)
    assert not encoder.cuts_texts and token_ids.tolist() == [
        *tokenizer.encode("one, two\nthree.").ids,
        2,
    ]


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1), max_size=40),
    st.integers(1, 30),
)
@example([0], 512)
def test_elias_fano_round_trip(base_values, repeats):
    values = sorted(base_values * repeats)
    encoded = EliasFano(
        b"before" + encode_ascending(np.array(values, np.uint64)) + b"after", offset=6
    )
    assert [encoded[i] for i in range(0, len(values), 17)] == values[::17]
    assert not values or encoded.between(0, len(values)).tolist() == values


def test_elias_fano_overhead_is_about_two_bits_per_value():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 20_000))
    assert 8 * len(encode_ascending(offsets)) / len(offsets) < np.log2(1000) + 2.2


def test_edge_case_rows_round_trip(spark, tmp_path):
    records = [
        (-(2**63), "first"),
        *enumerate(make_edge_case_texts()),
        (9, "again"),
        (9, "again"),
        (9, "other"),
    ]
    records += [
        *[(doc_id, f"text {doc_id}") for doc_id in range(10, 27_000, 3)],
        (2**63 - 1, "last"),
    ]
    docs_df = with_colliding_columns(
        documents(spark, [*records[::-1], (None, "no id")]), "shard"
    )
    output_dir = str(tmp_path / "token files")
    write_token_files(
        docs_df, output_dir, vocabulary_path(STORAGE_VOCABULARY), 2, shard_tokens=1000
    )
    assert_rows(read_token_files(spark, output_dir), expected_rows(records))

    shards = sorted(Path(output_dir).glob("*.ids"))
    stored_ids = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert len(shards) > 2 and stored_ids.tolist() == [
        token for _, text in records for token in reference_token_ids(text)
    ]
    first_shard = TokenShard(str(shards[0].with_suffix("")))
    assert first_shard.document(13).tolist() == reference_token_ids("text 13")
    with pytest.raises(KeyError):
        first_shard.document(14)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, vocabulary_path(STORAGE_VOCABULARY), 2)


@pytest.mark.parametrize("records", [[], [(1, "")]])
def test_empty_input_and_token_ids_over_16_bits(spark, tmp_path, records):
    write_token_files(
        documents(spark, records),
        str(tmp_path),
        vocabulary_path(STORAGE_VOCABULARY),
        70_000,
    )
    assert_rows(
        read_token_files(spark, str(tmp_path)),
        [(1, 0, 1, (70_000).to_bytes(4, "little"))][: len(records)],
    )


def test_query_matches_reference_tokenizer(spark, data_dir):
    records = sorted(
        (row["doc_id"], row["text"])
        for row in read_table(data_dir, "documents").to_pylist()
    )
    assert_rows(
        stored_tokens(spark, data_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected_rows(records)],
    )
