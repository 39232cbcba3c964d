"""Delivered CSV export files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.schema import RAW_FIELDS, RAW_SCHEMA


def _without_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of every file. A task reads the lines of a file's part in order, one file after another."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        file = batch.column("file").to_numpy()
        changes = np.append(file[0] != last, file[1:] != file[:-1])
        last = file[-1]
        header = changes & (batch.column("block").to_numpy() == 0)
        yield batch.select(["line"]).filter(pa.array(~header))


def read_sales_csv(spark: SparkSession, paths) -> DataFrame:
    """Read CSV exports with a header line into the 21 business fields, every one as text.

    The header is the first line of a file, whatever it says. Only a line feed ends a line; a
    carriage return before it is dropped, one inside a line is data. A quoted field may hold commas
    and doubled quotes. An empty field is NULL, an empty quoted one empty text. Short lines get NULL
    trailing fields, empty lines are skipped, values are not trimmed. Files are split across tasks
    like any text scan.
    """
    lines = spark.read.text(paths, lineSep="\n").select(
        F.regexp_replace("value", r"\r\z", "").alias("line"), F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"))
    data = lines.mapInArrow(_without_headers, "line string").where("line <> ''")
    # NUL cannot stand for NULL by accident: an empty field must differ from an empty quoted one.
    options = {"quote": '"', "escape": '"', "nullValue": "\x00", "emptyValue": "", "mode": "PERMISSIVE", "maxCharsPerColumn": "-1"}
    return data.select(F.from_csv("line", RAW_SCHEMA.simpleString()[7:-1].replace(":", " "), options).alias("fields")).select(
        *[F.col(f"fields.{name}").alias(name) for name in RAW_FIELDS])
