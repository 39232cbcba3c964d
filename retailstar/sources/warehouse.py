"""The stored star: Parquet tables of completed runs, and ad-hoc SQL over them.

Every run writes its tables to a folder of its own. A line in `completed_runs`, written last, names
the folders that make up the star from then on. Until then readers see the previous star whole, and
a run that fails half-way leaves it untouched.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retailstar.operators.warehouse import DECIDED_BY
from retailstar.schema import CLEAN_FIELDS, FACT_FIELDS, REJECT_FIELDS, STAR_TABLES, Star
from retailstar.session import hadoop_path

COMPLETED = "completed_runs"
#: Beside the six star tables: every clean line with its keys, and the lines that the fact refuses.
LINE_TABLES = ["keyed_lines", "rejected_lines"]


def last_run(spark: SparkSession, dest: str) -> dict | None:
    """run_id, tables (folders per table) and counts of the last completed run under dest, None without one."""
    store, path = hadoop_path(spark, f"{dest}/{COMPLETED}")
    if not store.exists(path):
        return None
    row = spark.read.text(f"{dest}/{COMPLETED}").agg({"value": "max"}).first()[0]
    return json.loads(row) if row else None


def record_run(spark: SparkSession, dest: str, run: dict) -> None:
    """Make a run the last completed one under dest."""
    # The time stands first in the line, so the largest line is the last run's.
    line = json.dumps({"completed_at": datetime.now(timezone.utc).isoformat(timespec="microseconds"), **run})
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(f"{dest}/{COMPLETED}")


class StarRun:
    """One run's writes. Tables of `base`, an earlier run, stay part of the star unless replaced."""

    def __init__(self, spark: SparkSession, dest: str, base: dict | None = None):
        self.spark, self.dest = spark, dest.rstrip("/")
        self.run_id = uuid.uuid4().hex
        base = base or {"tables": {}, "schemas": {}}
        self.tables: dict[str, list[str]] = {name: list(folders) for name, folders in base["tables"].items()}
        self.schemas: dict[str, dict] = dict(base["schemas"])
        #: Per stream that loads the star: its last batch, and the folders of keyed_lines that it wrote.
        self.streams: dict[str, dict] = dict(base.get("streams", {}))

    def write(self, name: str, df: DataFrame, append: bool = False) -> DataFrame:
        """Store a table, or more rows of it, and return the whole stored table."""
        folder = f"run-{self.run_id}/{name}"
        writer = df.write
        if name == "sales_fact":
            writer = writer.partitionBy("order_year")
        writer.parquet(f"{self.dest}/{folder}")
        self.tables[name] = (self.tables[name] if append else []) + [folder]
        self.schemas[name] = df.schema.jsonValue()
        return self.read(name)

    def read(self, name: str, folders: list[str] | None = None) -> DataFrame:
        """A table, or the part of it in some of its folders."""
        reader = self.spark.read.schema(StructType.fromJson(self.schemas[name]))
        paths = [f"{self.dest}/{folder}" for folder in (self.tables[name] if folders is None else folders)]
        if name != "sales_fact":
            return reader.parquet(*paths)
        # Spark reads folders that are partitioned by year one by one.
        return reduce(DataFrame.unionByName, [reader.parquet(path) for path in paths]).select(*FACT_FIELDS)

    def star(self) -> Star:
        """The star as stored so far."""
        t = {name: self.read(name) for name in STAR_TABLES + LINE_TABLES}
        return Star(
            **{name: t[name].drop(DECIDED_BY) for name in STAR_TABLES if name != "sales_fact"}, fact=t["sales_fact"],
            rejects=t["rejected_lines"].select(*REJECT_FIELDS), clean=t["keyed_lines"].select(*CLEAN_FIELDS),
            extras={"keyed": t["keyed_lines"], "rejected_lines": t["rejected_lines"]})

    def complete(self) -> dict[str, int]:
        """Make this run's tables the star that readers open; returns the stored row counts."""
        counts = {name: self.read(name).count() for name in STAR_TABLES}
        row = {"run_id": self.run_id, "tables": self.tables, "schemas": self.schemas, "streams": self.streams, "counts": counts}
        record_run(self.spark, self.dest, row)
        return counts


def open_star(spark: SparkSession, dest: str) -> Star:
    """The star of the last completed run under dest, in any session; refuses a folder without one."""
    run = last_run(spark, dest)
    if run is None:
        raise RuntimeError(f"no completed warehouse run under {dest}")
    return StarRun(spark, dest, run).star()


def run_sql(star: Star, text: str, params: dict | None = None) -> DataFrame:
    """Run caller SQL (Spark dialect) with named parameters (:name) over the star's tables as temp views."""
    spark = star.fact.sparkSession
    for name, df in star.tables().items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=params or {})
