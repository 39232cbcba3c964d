"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """text and label (0 or 1) of up to per_class documents for either label, chosen by a hash of doc_id.

    labels: doc_id, label. At most 2 * per_class ids are broadcast, however many labels there are.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    picked = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)]
    return documents.select("doc_id", "text").join(F.broadcast(reduce(DataFrame.union, picked)), "doc_id").select("text", "label")
