"""Jobs over a folder of corpus tables, each a function of (spark, folder).

They apply the operators of this package to whole tables and return digests
of the operators' results, one row per document, span or conversation."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlake.llm import (chat, decontamination, exact_dedup, language, language_model, packing, sharding, simhash,
                           token_files, toxicity, url_templates, vector_codes)
from trendlake.llm.common import fold, read_table
from trendlake.session import scratch_path, settled


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and digest what is read back."""
    target = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), target)
    return token_files.read_token_files(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences; one row per piece, ids as checksum."""
    return packing.pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "context", "step_group")


def equal_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts and the document that stays."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts, copies together."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format all turns for training and digest what is read back from it."""
    return chat.conversation_digests(chat.format_turns(turns))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate component."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), words=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; every fifth is held out from the labels' fit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(fold(F.col("doc_id"), 5) != 0)
    return toxicity.fit_toxicity(docs, labels).scored(docs).select(
        "row.doc_id", (fold(F.col("row.doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents; every fifth is held out from the fit."""
    docs = read_table(spark, folder, "documents")
    prototypes = language.learn_prototypes(docs.filter(fold(F.col("doc_id"), 5) != 0))
    held_out = fold(F.col("doc_id"), 5) == 0
    return docs.select("doc_id", held_out.alias("held_out"), language.predicted_language(prototypes).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a benchmark item, with that item."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; every tenth is held out from the counts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 10) == 0
    return language_model.score_documents(docs.withColumn("learned", ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and verdict: by a rule, or else by what the
    rules teach about its host's paths."""
    return url_templates.judge_urls(read_table(spark, folder, "pages"), allow=["org/", "com/fr/"],
                                    block=["example.org/es/", "example.org/en/1", "com/de/"])


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector's code and error, the error of all with its label,
    and a checksum of the codebooks."""
    vectors = read_table(spark, folder, "embeddings")
    books = vector_codes.learn_codebooks(vectors, parts=8, entries=16, rounds=6)
    rows = settled(vector_codes.encode_vectors(vectors, books).select("row.vec_id", "code", "error", "row.label"))
    labels = rows.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
