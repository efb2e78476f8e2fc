"""From raw documents to token ids: each stage's output is written and is the next's input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import byte_bpe, line_dedup, mixing, quality_classifier, simhash
from tickstream.llm.lineage import written_out
from tickstream.session import run_folder
from tickstream.sinks.tables import write_table
from tickstream.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return (quality_classifier.score_quality(whole, model, ["doc"])
            .where("predicted = 1").select("doc.*"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    return line_dedup.drop_repeated_lines(docs).drop("__removed")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, one document: that with the smallest id, or any if
    none has an id."""
    # Ids may be missing or repeated; row numbers, once written, name each row.
    rows = written_out(docs.withColumn("__row", F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row"))
    kept = (simhash.near_duplicates(rows, "__row").join(rows.select("__row", "doc_id"), "__row")
            .groupBy("component_id").agg(first.alias("first")).select("first.__row"))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes its words, rounded to whole documents, in the
    order of the mix. Documents without words are not taken."""
    copies = (mixing.whole_copies(*mixing.mix_sources(docs))
              .select(F.col("id").alias("__id"), F.explode("slots").alias("__slot")))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("__id")))
            .repartitionByRange("__slot", "__id").sortWithinPartitions("__slot", "__id")
            .select(*docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id, source and token ids."""
    return byte_bpe.encode_texts(docs, ["doc_id", "source"])


STAGES = [
    ("quality_classifier", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the result is the last stage's table."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
