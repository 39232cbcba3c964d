"""Raw feed to stored star schema, end to end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from retailstar.operators import warehouse as wh
from retailstar.operators.cleaning import clean_sales
from retailstar.schema import CLEAN_FIELDS, Star
from retailstar.session import scratch_path, temporary_copies
from retailstar.sources.warehouse import StarRun


def build_star(feed: DataFrame, store_master: DataFrame | None = None, store_count: int = 5, dest: str | None = None,
               check: Callable[[Star], object] | None = None) -> Star:
    """Clean the feed, build the five dimensions and the fact, keep the rejects apart, and store all of them.

    The tables go to `dest` (a fresh scratch folder if None) and are read from there by everything
    that uses the star. `check` sees the stored star before readers do; if it raises, the star that
    was stored before stays in place.
    """
    spark = feed.sparkSession
    run = StarRun(spark, dest or scratch_path(spark, "star"))
    with temporary_copies(spark):
        # Repeats change no dimension, so each one reads just its own columns of the feed, and the clean lines are stored only once.
        lines = clean_sales(feed, store_count, keep_repeats=True)
        product = run.write("dim_product", wh.dim_product(lines))
        customer = run.write("dim_customer", wh.dim_customer(lines))
        location = run.write("dim_location", wh.dim_location(lines))
        run.write("dim_date", wh.dim_date(lines))
        store = run.write("dim_store", wh.dim_store(spark, store_master, store_count))
        keyed = run.write("keyed_lines", wh.resolve_keys(clean_sales(feed, store_count, keep_id=True), product, customer, location, store))
        run.write("rejected_lines", rejected_lines(keyed))
        run.write("sales_fact", wh.number_fact(keyed.where(wh.is_fact_line())))
    star = run.star()
    if check:
        check(star)
    run.complete()
    return star


def rejected_lines(keyed: DataFrame) -> DataFrame:
    """The clean lines that the fact refuses, with their reasons."""
    return keyed.where(~wh.is_fact_line()).select(*CLEAN_FIELDS, wh.reasons_column().alias("reasons"))
