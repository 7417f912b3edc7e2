"""Queries that run each corpus operator on the full tables in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from citygrain.llm.exact_dedup import find_exact_duplicates
from citygrain.llm.language import fit_languages
from citygrain.llm.line_dedup import remove_repeated_chunks
from citygrain.llm.mixing import Mix, cyclic_weights
from citygrain.llm.near_dedup import NearDuplicates
from citygrain.llm.packing import cut_pieces, pack
from citygrain.llm.pii import fit_span_model
from citygrain.llm.pii_examples import generate_synthetic_texts
from citygrain.llm.pii_spans import KINDS
from citygrain.llm.quality import fit_quality
from citygrain.llm.search import quantize, top_k_search
from citygrain.llm.tables import load_documents, load_embeddings, load_labels
from citygrain.llm.token_files import read_token_files, write_token_files
from citygrain.llm.tokenizing import vocabulary_path
from citygrain.runtime import scratch_path

WEIGHT_CYCLE = (5, 2, 1)
QUALITY_THRESHOLD = 0.7
NUM_SYNTHETIC_TEXTS = 6_000
STORAGE_VOCABULARY = "word_bpe_49k.json"
STORAGE_END_ID = 2
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix with source weights 5, 2, 1 and at most 3 epochs."""
    documents = load_documents(spark, data_dir)
    return Mix(cyclic_weights(documents, WEIGHT_CYCLE)).report(documents)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out 20% from training to measure accuracy."""
    documents = load_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    predictions = fit_languages(documents.where(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, with components quantized to 1/64."""
    vectors = load_embeddings(spark, data_dir).select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_k_search(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, holding out 25% of the labels from training."""
    documents = load_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    scored = fit_quality(
        documents, load_labels(spark, data_dir).where(~held_out)
    ).score(documents)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(load_documents(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, length and checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        load_documents(spark, data_dir),
        output_dir,
        vocabulary_path(STORAGE_VOCABULARY),
        STORAGE_END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any multi-line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(
        load_documents(spark, data_dir).select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return each piece's position and checksum."""
    pieces = cut_pieces(
        load_documents(spark, data_dir),
        vocabulary_path(PACKING_VOCABULARY),
        PACKING_END_ID,
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a similarity threshold of 0.8 on five-word shingles and flag the documents to keep."""
    clusters = NearDuplicates().classes(load_documents(spark, data_dir))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the strict spans, plus all spans including model detections."""
    detections = fit_span_model(
        generate_synthetic_texts(spark, NUM_SYNTHETIC_TEXTS)
    ).find(load_documents(spark, data_dir))
    strict_spans = F.filter("spans", lambda span: span["strict"])

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detections.select(
        "doc_id",
        *map(count_strict_spans, KINDS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(strict_spans)).cast("long").alias("n_added"),
    )
