"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: The white space that separates words: space, and tab to carriage return.
BLANK = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold a document belongs to: crc32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows (never over twice as many) chosen by a hash of
    ``key``: the same rows whatever the partitioning.  Only for fitting."""
    total = max(df.count(), 1)
    return df.filter(F.pmod(F.xxhash64(key), F.lit(total)) < rows).limit(2 * rows)
