"""Star-schema construction: dimensions, surrogate keys, key resolution, the fact and its rejects.

Dimension keys are dense integers in business-key order, computed with the
distributed numbering of `retailstar.functions.indexing`. Large dimensions are
joined without hints, so that adaptive execution can pick broadcast or sort-merge
from measured sizes and split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions.indexing import row_index
from retailstar.functions.parsing import to_long
from retailstar.schema import FACT_FIELDS, LOCATION_FIELDS, MEASURE_TYPES, REJECT_FIELDS

PRODUCT_ATTRS = ["category", "sub_category", "product_name"]
CUSTOMER_ATTRS = ["customer_name", "segment"]


def surrogate_keys(values: DataFrame, key_cols: list, name: str = "key") -> DataFrame:
    """One row per distinct non-NULL business key, numbered 1..n densely in byte order of the key.

    Reproducible for any partitioning: the numbering follows the key order only.
    """
    cond = F.lit(True)
    for c in key_cols:
        cond = cond & F.col(c).isNotNull()
    distinct = values.select(*key_cols).where(cond).distinct()
    keyed = row_index(distinct, key_cols, name)
    return keyed.select(*key_cols, F.col(name).cast("bigint").alias(name))


#: Which line decided a member's attributes; kept with the dimension, so that later lines need only be compared with it.
DECIDED_BY = "decided_by"


def first_attributes(clean: DataFrame, key: str, attrs: list) -> DataFrame:
    """Per business key, `best`: rank and attributes of its line with the lowest integer row id, other ids coming last.

    Ties go to the lowest attribute tuple in byte order. `min` of a struct is a
    plain aggregate, so each map task pre-reduces its rows and a hot key costs one row per task.
    """
    n = to_long(F.col("row_id"))
    rank = F.struct(n.isNull().alias("no_integer"), F.coalesce(n, F.lit(0)).alias("row_id")).alias(DECIDED_BY)
    return clean.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(rank, *attrs)).alias("best"))


def numbered_members(members: DataFrame, key: str, key_name: str, attrs: list, after=0) -> DataFrame:
    """Dimension rows for first_attributes' members, numbered from after + 1 in key order."""
    keyed = row_index(members, [key], "_number")
    return keyed.select((F.col("_number") + after).cast("bigint").alias(key_name), key, *[f"best.{c}" for c in [*attrs, DECIDED_BY]])


def dim_product(clean: DataFrame) -> DataFrame:
    """One keyed row per product id with category, sub-category and name, and the line that decided them."""
    return numbered_members(first_attributes(clean, "product_id", PRODUCT_ATTRS), "product_id", "product_key", PRODUCT_ATTRS)


def dim_customer(clean: DataFrame) -> DataFrame:
    """One keyed row per customer id with name and segment, and the line that decided them."""
    return numbered_members(first_attributes(clean, "customer_id", CUSTOMER_ATTRS), "customer_id", "customer_key", CUSTOMER_ATTRS)


def location_columns(clean: DataFrame) -> DataFrame:
    """The five place columns of each line, postal code as the text of the cleaned integer."""
    return clean.withColumn("postal_code", F.col("postal_code").cast("string"))


def dim_location(clean: DataFrame) -> DataFrame:
    """One keyed row per distinct (country, state, city, postal code, region) with city and state present."""
    places = location_columns(clean).select(*LOCATION_FIELDS).where(
        F.col("city").isNotNull() & F.col("state").isNotNull()
    )
    keyed = row_index(places.distinct(), LOCATION_FIELDS, "location_key")
    return keyed.select(F.col("location_key").cast("bigint").alias("location_key"), *LOCATION_FIELDS)


def calendar(days: DataFrame) -> DataFrame:
    """Calendar rows for a DataFrame of `full_date` values."""
    d = F.col("full_date")
    dow = F.dayofweek(d)
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        dow.isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order date, inclusive.

    Its size is the number of days spanned, not the number of lines; the span is
    computed by one global aggregate and expanded in place, never collected.
    """
    bounds = clean.agg(
        F.min(F.to_date("order_date")).alias("lo"), F.max(F.to_date("order_date")).alias("hi")
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return calendar(days)


def dim_store(spark: SparkSession, store_master: DataFrame | None = None, store_count: int = 5) -> DataFrame:
    """Store dimension from a store register, or Store_1..Store_N named 'Retail Store i' without one.

    A store register is small and does not grow with sales, so a single ordered window is fine here.
    """
    if store_master is None:
        base = spark.range(1, store_count + 1).select(
            F.concat(F.lit("Store_"), F.col("id").cast("string")).alias("store_id"),
            F.concat(F.lit("Retail Store "), F.col("id").cast("string")).alias("store_name"),
            F.lit("Multi-Region").alias("region"),
        )
    else:
        base = store_master.select("store_id", "store_name", "region")
    w = Window.orderBy("store_id")
    return base.select(F.row_number().over(w).cast("bigint").alias("store_key"), "store_id", "store_name", "region")


def date_key_of(ts) -> "F.Column":
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def resolve_keys(clean: DataFrame, product: DataFrame, customer: DataFrame, location: DataFrame,
                 store: DataFrame, calendar_days: DataFrame | None = None) -> DataFrame:
    """Attach product, customer, location, store and date keys to every clean line by left joins.

    A NULL on either side never matches. The date key is yyyymmdd of the order
    date; when `calendar_days` is given it is kept only for days present there.
    """
    keyed = (
        clean.withColumn("_postal_text", F.col("postal_code").cast("string"))
        .join(product.select("product_id", "product_key"), "product_id", "left")
        .join(customer.select("customer_id", "customer_key"), "customer_id", "left")
        .join(
            location.select("location_key", *LOCATION_FIELDS).withColumnRenamed("postal_code", "_postal_text"),
            ["country", "state", "city", "_postal_text", "region"],
            "left",
        )
        .join(store.select("store_id", "store_key"), "store_id", "left")
        .drop("_postal_text")
        .withColumn("date_key", date_key_of(F.col("order_date")))
    )
    if calendar_days is not None:
        known = calendar_days.select(F.col("date_key").alias("_known_day"))
        keyed = keyed.join(F.broadcast(known), F.col("date_key") == F.col("_known_day"), "left").withColumn(
            "date_key", F.when(F.col("_known_day").isNotNull(), F.col("date_key"))
        ).drop("_known_day")
    return keyed


KEY_REASONS = [
    ("order_id", "order_id"),
    ("product_key", "product"),
    ("customer_key", "customer"),
    ("location_key", "location"),
    ("date_key", "date"),
    ("store_key", "store"),
]


def amounts_fit():
    """Whether all amounts of a line fit their warehouse types; a larger one would be lost from every sum."""
    cond = F.lit(True)
    for c, kind in MEASURE_TYPES.items():
        if c != "revenue":
            cond = cond & (F.col(c).isNull() | F.col(c).try_cast(kind).isNotNull())
    return cond


def reasons_column():
    """Array of the reasons a keyed line cannot enter the fact, in fixed order."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(label)) for c, label in KEY_REASONS], F.when(~amounts_fit(), F.lit("amount"))),
        lambda x: x.isNotNull(),
    )


def is_fact_line():
    """Whether a keyed line enters the fact: all keys are there and all amounts fit."""
    cond = amounts_fit()
    for c, _ in KEY_REASONS:
        cond = cond & F.col(c).isNotNull()
    return cond


def conform_fact(keyed: DataFrame, carry=()) -> DataFrame:
    """The fact columns with warehouse types; money rounded half-up to cents per line.

    `carry` names extra columns kept after the fact columns (for ordering or audit).
    """
    cols = []
    for c in FACT_FIELDS:
        if c == "sales_id":
            continue
        if c in MEASURE_TYPES:
            source = "sales" if c == "revenue" else c
            cols.append(F.col(source).try_cast(MEASURE_TYPES[c]).alias(c))
        elif c in ("product_key", "customer_key", "location_key", "store_key"):
            cols.append(F.col(c).cast("bigint").alias(c))
        else:
            cols.append(F.col(c))
    return keyed.select(*cols, *carry)


def split_orphans(keyed: DataFrame) -> DataFrame:
    """Clean lines that cannot enter the fact, with their reasons (the fact's complement)."""
    return keyed.where(~is_fact_line()).withColumn("reasons", reasons_column()).select(*REJECT_FIELDS)


def number_fact(fact_lines: DataFrame) -> DataFrame:
    """Conformed fact rows with sales_id 1..n in (date, row id, content) order, stored once.

    The range partitioning that numbers the rows also lays the fact out by date,
    the order it is written in, so date filters can skip whole files.
    """
    staged = conform_fact(
        fact_lines.withColumn("_rid", to_long(F.col("row_id"))), carry=("_rid", "row_id")
    )
    order = [
        "date_key", "_rid", "row_id", "order_id", "product_key", "customer_key", "location_key",
        "store_key", "order_date", "ship_date", "ship_mode", "sales", "quantity", "discount", "profit",
    ]
    numbered = row_index(staged, order, "sales_id")
    return numbered.select(F.col("sales_id").cast("bigint").alias("sales_id"), *FACT_FIELDS[1:])
