"""Corpus jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.clusters import cluster_vectors
from retailstar.llm.decontamination import contaminations
from retailstar.llm.fingerprints import similar_fingerprints
from retailstar.llm.licenses import license_notices
from retailstar.llm.line_quality import fit_line_quality, score_line_quality
from retailstar.llm.near_duplicates import near_duplicates
from retailstar.llm.packing import packed_sequences
from retailstar.llm.quality_rules import quality_rules
from retailstar.llm.repeats import remove_repeats
from retailstar.llm.sharding import shard_documents
from retailstar.llm.source_terms import source_divergence
from retailstar.llm.toxicity import fit_toxicity, score_toxicity
from retailstar.llm.web_archives import archived_pages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, which decides whether its label may be learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _judged(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
                         *[c for c in scored.columns if c not in ("doc_id", "score")])


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents, over distinct runs of four words at a similarity of 0.8."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4, percent=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier in the corpus."""
    return remove_repeats(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "repeats.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, with cutoffs chosen on the labelled ones."""
    return quality_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, word for word or with a few edits."""
    return contaminations(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of sequences of 1024 tokens, with the tokenizer file in $TOKENIZER_DIR."""
    return packed_sequences(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by its lines; labels of one fold in four are held out."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = _fold(4) == 2
    return _judged(score_line_quality(documents, fit_line_quality(documents, labels.where(~held_out))), held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and its offending sentences; labels of one fold in three are held out."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = _fold(3) == 1
    return _judged(score_toxicity(documents, fit_toxicity(documents, labels.where(~held_out))), held_out)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License notices that documents carry, and where."""
    return license_notices(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, each compact in language, source and length.

    law names what the shards keep equal; grown_shard, where a row would go with one more shard, is
    null because all runs would move.
    """
    shards = shard_documents(_table(spark, folder, "documents"), ["lang", "source", "n_chars"])
    return shards.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def archived_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """What the web archives of all pages hold, after writing them and reading them back."""
    return archived_pages(_table(spark, folder, "pages"))


def compared_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their terms, and which terms mark each source."""
    return source_divergence(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embedding vectors."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in at most four bits."""
    return similar_fingerprints(_table(spark, folder, "documents"))
