"""Plan shape: no row-at-a-time Python in the ETL and KPI plans, no cartesian products."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from retailstar.operators.cleaning import cast_numeric, dedupe_rows
from retailstar.plans import jobs
from retailstar.plans.star import build_star

from helpers import feed, stores

KPIS = ["monthly_revenue", "top_products_by_revenue", "customer_lifetime_value", "store_ranking",
        "product_affinity", "rfm_segments", "city_performance", "clean_sales", "check_constraints"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", KPIS)
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.assign_store(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<row_id:string>" in plan


def test_lines_are_compared_only_after_their_one_shuffle(spark):
    """A reading task must not hold the lines of its whole split."""
    repeated = feed(spark, [dict(row_id=i % 3, order_id=None, sales="1.0" if i < 3 else "1") for i in range(9)])
    unique = dedupe_rows(cast_numeric(repeated))
    above, below = _plan(unique).split("Exchange")
    assert "HashAggregate" in above and "HashAggregate" not in below
    assert unique.count() == 3


def test_lines_of_an_order_stay_together(spark):
    """They share most of their text, so side by side they are stored and sent in less room."""
    rows = [dict(row_id=i, order_id=f"O{i // 3}", order_date="2021-05-05", customer_id=f"C{i // 3}", sales=i) for i in range(90)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = dedupe_rows(cast_numeric(feed(spark, rows))).select("order_id", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(placed) == 90 and len({r.part for r in placed}) > 1
    assert len({(r.order_id, r.part) for r in placed}) == 30


def test_build_stores_clean_lines_once(spark, monkeypatch):
    written, plain = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: written.append(self._df.columns) or plain(self, *a, **k))
    rows = [dict(row_id=i % 4, order_id="O1", order_date="2021-05-05", customer_id=f"C{i % 4}", product_id="P1", sales=1) for i in range(9)]
    star = build_star(feed(spark, rows), stores(spark))
    assert sum("line_id" in columns for columns in written) == 1
    assert star.fact.count() == 4 == star.dim_customer.count()


def test_kpi_scans_the_stored_fact_once(spark, data_dir, capsys):
    jobs.monthly_revenue(spark, f"{data_dir}/sf0.001").explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("/sales_fact]") == 1 and "/keyed_lines]" not in plan
    assert "ReadSchema: struct<date_key:int,sales:decimal(15,2)>" in plan
