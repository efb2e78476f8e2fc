"""The operators run over the tables of a data folder; each job takes (spark, data_dir)."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import (alignment, byte_bpe, embedding_dedup, line_dedup, mixing, pii,
                            quality_classifier, quality_rules, sharding, simhash, token_files,
                            url_filter, vector_codes)
from tickstream.llm.lineage import written_out
from tickstream.operators.enrich import broadcast_if_small
from tickstream.session import run_folder
from tickstream.sources.tables import read_table

#: Host, path and verdict of the crawl's URL rules.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"),
             ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
             ("com", "/de/", "block")]


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and how many lines were cut."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).withColumnRenamed("__removed", "removed_lines")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule statistics and verdict."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.apply_rules(
        docs, quality_rules.fit_rules(docs, read_table(spark, data_dir, "labels")))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 epochs takes, by source weights."""
    sizes, mix = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixing.taken_words(sizes, mix).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by the crawl's rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), rules)


def held_out(id_col: str) -> Column:
    """A third of all documents, by id, whose labels no model may learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; held-out rows take no part in learning."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = quality_classifier.fit_quality(docs.where(~held_out("doc_id")),
                                           labels.where(~held_out("doc_id")))
    return quality_classifier.score_quality(
        docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), model,
        ["doc_id", "held_out"])


def embedding_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links and group among those of its label."""
    return embedding_dedup.near_vectors(read_table(spark, data_dir, "embeddings"))


def simhash_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.find_personal_data(read_table(spark, data_dir, "documents"))


def byte_bpe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded with the byte-level vocabulary."""
    return byte_bpe.round_trips(read_table(spark, data_dir, "documents"))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files, and every document read back from them."""
    path = run_folder(spark, "tokens")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path)
    return token_files.read_documents(spark, path)


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 16 shards of equal row counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return sharding.shard_rows(docs, 16).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        F.col("__shard").alias("shard"), F.col("__slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens by two tokenizers, aligned, and how common their links are."""
    aligned = alignment.align_texts(read_table(spark, data_dir, "documents"), ["doc_id"])
    groups = F.when(F.col("__groups") == "", "").otherwise(F.sha2("__groups", 256))
    links = F.size("__links").cast("bigint")
    return alignment.rate_links(aligned.select(
        "doc_id", F.col("__n_a").alias("n_a"), F.col("__n_b").alias("n_b"),
        links.alias("n_groups"), links.alias("n_links"), groups.alias("groups_sha256"), "__links"
    )).select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.col("__n_best").alias("n_best"),
              F.col("__count_sum").alias("count_sum"), "groups_sha256")


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of 16 indexes, with its error and that of its label."""
    coded, books = vector_codes.code_vectors(read_table(spark, data_dir, "embeddings"),
                                             keep=("label",))
    coded = written_out(coded)
    errors = broadcast_if_small(coded.groupBy(F.col("label").alias("of")).agg(
        F.sum("__error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.col("__code").alias("code"), F.col("__error").alias("error"), "label_error",
        F.lit(digest).alias("codebooks_sha256"))
