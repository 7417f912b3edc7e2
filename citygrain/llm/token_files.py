"""Store a corpus as binary token ids with Elias-Fano encoded document boundaries.

A token folder contains shards, ordered by ``doc_id``, and a Parquet ``manifest`` that lists them:

* ``<shard>.ids`` contains only the concatenated little-endian token ids, 16-bit if the vocabulary fits and 32-bit
  otherwise. A training data loader can memory-map it.
* ``<shard>.idx`` has a header (magic bytes ``CGEF``, 32-bit id width in bytes, 64-bit first ``doc_id``) and two
  Elias-Fano sequences: the document offsets into the id array, ending with its length, and each ``doc_id`` relative
  to the first. This takes under two bytes for a typical document, compared with sixteen for two 64-bit arrays.

Tasks write through Arrow filesystems (local or mounted, HDFS, S3, GCS, Azure). Writes tolerate executor loss: files
are renamed into place only when complete, task retries write identical bytes, and Spark commits the manifest last.
"""

from __future__ import annotations

import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citygrain.llm.batches import lengths_to_offsets
from citygrain.llm.elias_fano import EliasFano, encode_ascending
from citygrain.llm.ordering import with_exclusive_prefix_sum
from citygrain.llm.tokenizing import pack_token_ids, load_vocabulary
from citygrain.runtime import runs_in_tasks, spread
from citygrain.sources import filesystem

SHARD_TOKENS = 1 << 28

_MAGIC, _HEADER = b"CGEF", "<4sIq"
_MANIFEST_SCHEMA = (
    "shard string, n_documents long, n_tokens long, first_doc_id long, last_doc_id long"
)
_DOCUMENTS_PER_READ = 512
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# (document ids, concatenated token ids, token count per document)
TokenBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write each document's token ids, followed by ``eos_id``, to ``folder``, which must be new or empty.

    Each task writes one ``doc_id`` range and rolls over to a new shard once the current one reaches ``shard_tokens``.

    Edge cases: null or empty text is encoded as just ``eos_id``. Rows with duplicate ids are all written, ordered by
    text. Rows with a null ``doc_id`` are dropped because they cannot be looked up. Empty input produces an empty
    manifest. Extra columns are ignored.
    """
    spark = documents.sparkSession
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    vocabulary = load_vocabulary(spark, tokenizer_path)
    uri = filesystem.qualify_path(spark, folder)
    id_bytes = 2 if max(vocabulary.largest_id, eos_id) < 1 << 16 else 4

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for row_slice, token_ids, offsets in vocabulary.encoder().encode(
                batch["text"], eos_id
            ):
                yield doc_ids[row_slice].copy(), token_ids, np.diff(offsets)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_batches = encode_batches(batches)
        for shard_index, first_batch in enumerate(token_batches):
            shard = f"shard-{TaskContext.get().partitionId():07d}-{shard_index:05d}"
            summary = _write_shard(
                f"{uri}/{shard}",
                chain([first_batch], token_batches),
                id_bytes,
                shard_tokens,
            )
            yield pa.RecordBatch.from_pylist([{"shard": shard, **summary}])

    texts = documents.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (32-bit, binary)."""
    uri = filesystem.qualify_path(spark, folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    shards = with_exclusive_prefix_sum(
        manifest, ["shard"], col("n_tokens"), "start"
    ).select("shard", "start")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenShard(f"{uri}/{row['shard']}").batches(row["start"])

    return spread(shards, "shard").mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


@runs_in_tasks
class TokenShard:
    """Reader for the shard at a URI or absolute path (without extension). Only the index is held in memory."""

    def __init__(self, uri: str):
        self._system, self._path = _resolve_filesystem(uri)
        with self._system.open_input_file(f"{self._path}.idx") as file:
            index = file.read()
        magic, self._id_bytes, self._first_doc_id = struct.unpack_from(_HEADER, index)
        if magic != _MAGIC:
            raise ValueError(f"{uri}.idx is not a token index")
        self._offsets = EliasFano(index, struct.calcsize(_HEADER))
        self._doc_ids = EliasFano(index, self._offsets.end)

    def __len__(self) -> int:
        return len(self._doc_ids)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document matching ``doc_id``."""
        relative_id = doc_id - self._first_doc_id
        position = bisect_left(self._doc_ids, relative_id)
        if position == len(self) or self._doc_ids[position] != relative_id:
            raise KeyError(doc_id)
        return self._tokens(self._offsets[position], self._offsets[position + 1])

    def batches(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order as record batches, with token offsets starting at ``base_offset``."""
        for start in range(0, len(self), _DOCUMENTS_PER_READ):
            stop = min(start + _DOCUMENTS_PER_READ, len(self))
            offsets = self._offsets.between(start, stop + 1).astype(np.int64)
            columns = {
                "doc_id": self._doc_ids.between(start, stop).view(np.int64)
                + self._first_doc_id,
                "start": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack_token_ids(
                    self._tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
            yield pa.record_batch(columns)

    def _tokens(self, start: int, end: int) -> np.ndarray:
        with self._system.open_input_file(f"{self._path}.ids") as file:
            data = file.read_at((end - start) * self._id_bytes, start * self._id_bytes)
        return np.frombuffer(data, f"<u{self._id_bytes}", count=end - start)


def _write_shard(
    uri: str, token_batches: Iterator[TokenBatch], id_bytes: int, shard_tokens: int
) -> dict[str, int]:
    """Write batches until the shard is full. Token ids are streamed; only document ids and lengths are buffered."""
    doc_ids, lengths = [], []
    with _open_atomic_output(f"{uri}.ids") as file:
        for batch_doc_ids, token_ids, batch_lengths in token_batches:
            file.write(token_ids.astype(f"<u{id_bytes}"))
            doc_ids.append(batch_doc_ids)
            lengths.append(batch_lengths)
            if file.tell() >= shard_tokens * id_bytes:
                break
    doc_ids = np.concatenate(doc_ids)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    with _open_atomic_output(f"{uri}.idx") as file:
        file.write(struct.pack(_HEADER, _MAGIC, id_bytes, doc_ids[0]))
        file.write(encode_ascending(offsets))
        file.write(encode_ascending((doc_ids - doc_ids[0]).view(np.uint64)))
    return dict(
        n_documents=len(doc_ids),
        n_tokens=offsets[-1],
        first_doc_id=doc_ids[0],
        last_doc_id=doc_ids[-1],
    )


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, colon, rest = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        _ARROW_SCHEMES.get(scheme, scheme) + colon + rest
    )
