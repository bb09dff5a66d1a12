"""From raw documents to packed training sequences.

Each stage reads what the one before has written: documents that a classifier
finds toxic go, then all but one of equal and of nearly equal texts, then
documents that repeat a benchmark, and the rest is packed into sequences.

Ids may be missing or shared by different texts.  So the first stage gives each
row a key, which is stored with it until the last documents are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlake.llm.common import read_table
from trendlake.llm.decontamination import find_leaks
from trendlake.llm.exact_dedup import drop_duplicates
from trendlake.llm.packing import pack_documents
from trendlake.llm.simhash import near_duplicate_groups
from trendlake.llm.toxicity import fit_toxicity
from trendlake.session import configure, scratch_path, settled

KEY = "_stored_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what scores below 0.5 with a model fitted to the folder's labels."""
    configure(spark)
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return model.scored(docs).filter("score < 0.5").select("row.*").withColumn(KEY, F.monotonically_increasing_id())


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; one
    without an id only if none of them has any."""
    rows = _keyed(docs)
    groups = near_duplicate_groups(rows.select(F.col(KEY).alias("doc_id"), "text"), words=4, distance=4)
    members = groups.select(F.col("doc_id").alias(KEY), "component_id").join(rows.select(KEY, "doc_id"), KEY)
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", KEY)).alias("first")).select(f"first.{KEY}")
    kept = _without(rows, members.join(first, KEY, "left_anti"))
    return kept if KEY in docs.columns else kept.drop(KEY)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that repeat no benchmark item."""
    rows = _keyed(docs)
    leaks = find_leaks(rows.select(F.col(KEY).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return _without(rows, leaks.withColumnRenamed("doc_id", KEY)).drop(KEY)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences' pieces with their token ids."""
    configure(spark)
    return pack_documents(docs)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row that stays the same when read again."""
    return docs if KEY in docs.columns else settled(docs.withColumn(KEY, F.monotonically_increasing_id()))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Those of ``rows`` whose key is not among ``dropped``."""
    gone = dropped.select(F.col(KEY).alias("gone")).distinct()
    return rows.join(gone, rows[KEY] == gone["gone"], "left_anti")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
