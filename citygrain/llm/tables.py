"""Loaders for the corpus tables, each stored as ``<table>.parquet`` (a file or directory) in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citygrain.sources.catalog import input_path
from citygrain.sources.files import repartition_small_scan


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table: ``doc_id``, ``text``, ``lang`` (if known), ``source`` and text length ``n_chars``."""
    path = input_path(data_dir, "documents")
    return repartition_small_scan(spark.read.parquet(path), path)


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``quality`` labels (0 or 1) for a subset of the documents, keyed by ``doc_id``."""
    return spark.read.parquet(input_path(data_dir, "labels"))


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the embeddings table: ``vec_id`` and ``embedding`` (an array of floats)."""
    return spark.read.parquet(input_path(data_dir, "embeddings"))
