"""Tokenize text on the executors using a vocabulary file from the ``tokenizers`` library.

The library spends most of its time re-encoding repeated words. Text is therefore split at boundaries that no token
can span, and each distinct piece is encoded once per Python worker. The ids match those from encoding the full text.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from citygrain.llm.batches import slices, utf8_buffers
from citygrain.runtime import runs_in_tasks
from citygrain.sources import filesystem

_SLICE_BYTES = 2 << 20
_CACHE_BYTES = 24 << 20

# Code points covering the Latin, Greek and Cyrillic alphabets.
_ALPHABET_CODE_POINTS = range(0x530)

_PROBE_PARTS = (
    "Word",
    "it's",
    "é",
    "ΑΣ",
    "中文",
    "42",
    "?!",
    ".",
    ",",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\xa0",
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the ids between each pair of consecutive offsets into a binary value of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _byte_lookup_table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_STARTS_GAP = _byte_lookup_table(" \n")
_ENDS_CLAUSE = _byte_lookup_table(".,")
_IS_LETTER = _byte_lookup_table(string.ascii_letters)
_SPACES = [
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]
_IS_SPACE = np.isin(np.arange(256), [space[0] for space in _SPACES if len(space) == 1])
_IS_SPACE_PENULTIMATE_BYTE = np.isin(
    np.arange(256), [space[-2] for space in _SPACES if len(space) > 1]
)


def _pre_tokenize(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts where whitespace starts or where a period or comma follows a letter.

    Return the pieces and each text's offset into them.
    """
    data, offsets = utf8_buffers(texts)
    candidates = np.flatnonzero(data[2:] <= ord(".")) + 2
    curr = data[candidates]
    prev = data[candidates - 1]
    after_space = _IS_SPACE.take(prev) | _IS_SPACE_PENULTIMATE_BYTE.take(
        data[candidates - 2]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (_STARTS_GAP.take(curr) & ~after_space) | (
        _ENDS_CLAUSE.take(curr) & _IS_LETTER.take(prev)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, offsets)


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and each word-internal letter to its normalized, pre-tokenized form.

    This translation table lets plain words go directly to the tokenizer's model, which takes a quarter of the time.
    """
    if not tokenizer.pre_tokenizer:
        return {}

    def preprocess(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    pre_tokens = {
        cp: preprocess(f"a{chr(cp)}a")
        for cp in _ALPHABET_CODE_POINTS
        if chr(cp).isalpha()
    }
    letters = {
        cp: words[0][1:-1] for cp, words in pre_tokens.items() if len(words) == 1
    }
    return letters | {ord(" "): "".join(preprocess(" a"))[:-1]}


def _encode_texts(
    texts: pa.LargeStringArray, encode: Callable[[str], list[int]]
) -> pa.LargeListArray:
    ids, offsets = array("I"), [0]
    for text in texts.to_numpy(zero_copy_only=False):
        ids.fromlist(encode(text))
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(offsets, np.array(ids, np.uint32))


@runs_in_tasks
class Encoder:
    """A tokenizer with a bounded cache of encoded pieces. It adds no special tokens and never truncates or pads.

    Falls back to encoding full texts if a probe shows that the vocabulary's tokens span piece boundaries.
    """

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spellings = _spellings(self._tokenizer)
        letters = "".join(chr(code_point) for code_point in self._spellings).strip()
        self._plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")

        self._cache_bytes = cache_bytes
        self._known = pa.array([], pa.large_string())
        self._known_ids = _encode_texts(self._known, self._piece_ids)

        added_token_texts = [
            f"a {token.content} b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [*map("".join, product(_PROBE_PARTS, repeat=3)), *added_token_texts],
            pa.large_string(),
        )
        self.cuts_texts = self._encode_pieces(probe) == _encode_texts(
            probe, self._text_ids
        )

    def encode(
        self, texts: pa.Array, eos_id: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, token ids, text offsets) for each chunk of texts, appending ``eos_id`` to every text."""
        start = 0
        for chunk in slices(texts, _SLICE_BYTES):
            encoded = (
                self._encode_pieces(chunk)
                if self.cuts_texts
                else _encode_texts(chunk, self._text_ids)
            )
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
            yield slice(start, start + len(chunk)), ids, offsets + np.arange(
                len(offsets)
            )
            start += len(chunk)
            # Arrow's memory pool would otherwise retain the freed, variably sized buffers for the worker's lifetime.
            pa.default_memory_pool().release_unused()

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _piece_ids(self, piece: str) -> list[int]:
        if self._plain_word.fullmatch(piece):
            return [
                token.id
                for token in self._model.tokenize(piece.translate(self._spellings))
            ]
        return self._text_ids(piece)

    def _encode_pieces(self, texts: pa.LargeStringArray) -> pa.LargeListArray:
        pieces, text_offsets = _pre_tokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _look_up(self, distinct_pieces: pa.LargeStringArray) -> pa.LargeListArray:
        """Return each piece's token ids. Cache misses are added while they fit, since frequent pieces appear early."""
        match_indices = pc.index_in(self._known, value_set=distinct_pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_pieces)), hit_indices)
        new_pieces = distinct_pieces.take(miss_indices)
        new_ids = _encode_texts(new_pieces, self._piece_ids)
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if (
            sum(
                part.nbytes
                for part in (self._known, self._known_ids, new_pieces, new_ids)
            )
            <= self._cache_bytes
        ):
            self._known = pa.concat_arrays([self._known, new_pieces])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        order = np.empty(len(distinct_pieces), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(distinct_pieces)
        )
        return ids.take(order)


@dataclass(frozen=True)
class Vocabulary:
    largest_id: int
    shared: Broadcast

    def encoder(self) -> Encoder:
        """Return this worker's encoder. It is kept in the broadcast value so its cache is reused across tasks."""
        state = self.shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a vocabulary from a local path or URI and broadcast it, so executors do not need access to the file."""
    definition = (
        filesystem.read_text(spark, path)
        if "://" in path
        else Path(path).read_text("utf-8")
    )
    largest_id = max(Tokenizer.from_str(definition).get_vocab().values())
    return Vocabulary(
        largest_id, spark.sparkContext.broadcast({"definition": definition})
    )
