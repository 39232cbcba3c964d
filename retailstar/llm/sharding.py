"""Shards ordered along a Hilbert curve, so that each covers a compact range in every metadata dimension.

Each dimension is cut into cells of about equal rows, the cells' coordinates become a position on
the curve, and the ordered documents are cut into runs. A reader that filters on any of the
dimensions can skip most shards by their smallest and largest values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from retailstar.functions.indexing import row_index
from retailstar.llm.scratch import Scratch

#: Each dimension has 2^BITS cells.
BITS = 5


def hilbert_position(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with coordinates below 2^bits, one row per point.

    From the highest bit down, every coordinate's bit turns or mirrors the lower bits of the first
    one as the curve does in that part of the cube; the result in Gray code is then unfolded.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            set_ = (x[i] >> bit) & 1 == 1
            swapped = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_, low, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    position = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for coordinate in x:
            position = (position << 1) | ((coordinate >> bit) & 1)
    return position


def _with_numbers(df: DataFrame, dimensions: list[str]) -> tuple[DataFrame, dict[str, Column]]:
    """df and, per dimension, a number in the column's order: for text, the place among all distinct values."""
    numbers = {}
    for i, name in enumerate(dimensions):
        if isinstance(df.schema[name].dataType, StringType):
            places = row_index(df.select(name).where(F.col(name).isNotNull()).distinct(), [name], f"_place{i}")
            df = df.join(places, name, "left")
            numbers[name] = F.col(f"_place{i}").cast("double")
        else:
            numbers[name] = F.col(name).cast("double")
    return df, numbers


def curve_positions(df: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """Add curve: the position of each row by its cells. A null lies in the first cell of its dimension."""
    shares = [i / 2**bits for i in range(1, 2**bits)]
    columns = df.columns
    df, numbers = _with_numbers(df, dimensions)
    cuts = df.agg(*[F.percentile_approx(value, shares, 1000).alias(name) for name, value in numbers.items()]).first()
    cells = []
    for name, value in numbers.items():
        # The last cut is the largest value if values are few, and then has no rows above it.
        own = sorted(set(cuts[name] or []))[:-1]
        above = F.size(F.filter(F.array(*map(F.lit, own)).cast("array<double>"), lambda cut: F.coalesce(value > cut, F.lit(False))))
        # Few distinct values are spread over the whole side of the cube.
        cells.append(F.floor(above * 2**bits / (len(own) + 1)))

    @F.pandas_udf("bigint")
    def position(cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_position(np.stack(cells.to_list()), bits))

    return df.select(*columns, position(F.array(*cells)).alias("curve"))


def shard_documents(documents: DataFrame, dimensions: list[str], shards: int = 16) -> DataFrame:
    """Deal all documents into `shards` runs along the curve, whose row counts differ by one at most.

    documents: doc_id, text and the dimensions (numbers or text). Returns one row per input row:
    doc_id, size (UTF-8 bytes of the text plus one), text_crc32, curve, shard and slot, the row's
    gapless place in its shard, with the dimensions after them.

    Rows of one cell are ordered by text and doc_id, so equal texts of a cell stand together. A null
    text counts as empty. With fewer rows than shards, the last shards are empty.
    """
    text = F.coalesce("text", F.lit(""))
    small = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        *[F.col(name).alias(f"d{i}") for i, name in enumerate(dimensions)])
    small = Scratch(documents.sparkSession, "shards").store(small, "sizes")
    placed = row_index(
        curve_positions(small, [f"d{i}" for i in range(len(dimensions))]), ["curve", "text_crc32", "doc_id"], "place")
    total = placed.agg(F.count("place")).first()[0]
    least, more = divmod(total, shards)
    at, long_run = F.col("place") - 1, more * (least + 1)
    # The first `more` shards hold one row more than the rest.
    shard = F.when(at < long_run, F.floor(at / (least + 1))).otherwise(more + F.floor((at - long_run) / max(least, 1)))
    begin = F.col("shard") * least + F.least("shard", F.lit(more))
    return placed.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32", "curve", "shard", (at - begin).cast("bigint").alias("slot"),
        *[F.col(f"d{i}").alias(name) for i, name in enumerate(dimensions)])
