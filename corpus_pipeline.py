"""The corpus pipeline: raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.decontamination import contaminations
from retailstar.llm.near_duplicates import near_duplicates
from retailstar.llm.packing import packed_sequences
from retailstar.llm.quality_rules import quality_rules
from retailstar.llm.repeats import remove_repeats
from retailstar.llm.scratch import Scratch


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of docs whose doc_id, null included, is in kept."""
    kept = kept.select(kept["doc_id"].alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule; cutoffs come from the labels table of sf_dir."""
    return _only(docs, quality_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates, and each doc_id and text once."""
    kept = _only(docs, near_duplicates(docs).where("kept"))
    # Texts are moved for it only if a doc_id does occur again.
    unique = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    return kept if unique else kept.dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier out of the texts, and drop documents of which nothing is left.

    n_chars follows the text.
    """
    cut = remove_repeats(docs).withColumn("n_chars", F.when(F.col("repeats.n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cut.where("repeats.n_removed = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table of sf_dir.

    They are told apart by their texts, so that rows without a doc_id are judged one by one.
    """
    text = F.xxhash64("text")
    leaks = contaminations(docs.withColumn("doc_id", text), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select(F.col("doc_id").alias("_leaked")).distinct(), text == F.col("_leaked"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 1024 tokens, with the tokenizer file in $TOKENIZER_DIR."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of sf_dir, storing and rereading the table between them."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
