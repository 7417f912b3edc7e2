"""Pipeline that transforms raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory. All stages but the last preserve their input columns. See the operators' docstrings
for how nulls, duplicate rows and other edge cases are handled; empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from citygrain.llm.language import fit_languages
from citygrain.llm.line_dedup import deduplicate_chunks
from citygrain.llm.mixing import Mix, cyclic_weights
from citygrain.llm.near_dedup import NearDuplicates
from citygrain.llm.packing import cut_pieces, pack
from citygrain.llm.queries import PACKING_END_ID, PACKING_VOCABULARY, WEIGHT_CYCLE
from citygrain.llm.tables import load_documents
from citygrain.llm.tokenizing import vocabulary_path
from citygrain.runtime import materialize, workspace
from citygrain.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in the data directory."""
    return fit_languages(load_documents(spark, sf_dir)).accepted(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove multi-line chunks that occur earlier in the corpus, and drop documents that become empty as a result."""
    return deduplicate_chunks(docs).withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return NearDuplicates().drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Upsampled copies keep their ``doc_id``."""
    return Mix(cyclic_weights(docs, WEIGHT_CYCLE)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum and its position in a training sequence."""
    pieces = cut_pieces(docs, vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID)
    return pack(pieces).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written to shared storage and read back."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = load_documents(spark, sf_dir)
    with workspace() as store:
        for _, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
