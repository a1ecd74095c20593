"""Batch and streaming readers for the source systems' Parquet extracts.

A source directory contains one ``<table>.parquet`` per table, either a file or a directory.
It may also contain a manifest, ``row_counts.json``, that maps table names to row counts.
"""

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from tallyhouse.sources import files
from tallyhouse.sources.schemas import SOURCE_SCHEMAS

MANIFEST = "row_counts.json"
LINEAGE_COLUMNS = ("_ingest_timestamp", "_source_file")


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
        f"{source_dir}/{name}.parquet"
    )


def read_extract_with_inferred_schema(
    spark: SparkSession, source_dir: str, name: str
) -> DataFrame:
    """Read an extract with the schema inferred from its files, including undeclared columns."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def read_manifest(spark: SparkSession, source_dir: str) -> dict[str, int] | None:
    """Return the source-reported row count per table, or None if there is no manifest."""
    if MANIFEST not in files.list_names(spark, source_dir):
        return None
    row_counts = json.loads(files.read_text(spark, f"{source_dir}/{MANIFEST}"))
    return {name.lower(): row_count for name, row_count in row_counts.items()}


def extracts_fingerprint(spark: SparkSession, source_dir: str) -> int | None:
    """Hash the paths, sizes and modification times of the extract and manifest files."""
    expected_names = {MANIFEST, *(f"{name}.parquet" for name in SOURCE_SCHEMAS)}
    paths = [
        f"{source_dir}/{name}"
        for name in expected_names & {*files.list_names(spark, source_dir)}
    ]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def stream_extract(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an extract as a file stream with its declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    # A file stream accepts a single file only if the path is a glob, so use an exact-match glob.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{source_dir}/{{{name}.parquet}}"
    )


def with_lineage(source_df: DataFrame, ingested_at: datetime | Column) -> DataFrame:
    """Add the ingestion timestamp and source file path to a DataFrame read from files."""
    lineage = (lit(ingested_at), col("_metadata.file_path"))
    return source_df.withColumns(dict(zip(LINEAGE_COLUMNS, lineage, strict=True)))
