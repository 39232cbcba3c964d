"""Column lists, schemas and the Star container."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# Header of a delivered CSV export, in file order.
CSV_HEADER = [
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
    "Customer Name", "Segment", "Country", "City", "State", "Postal Code", "Region",
    "Product ID", "Category", "Sub-Category", "Product Name", "Sales", "Quantity",
    "Discount", "Profit",
]

# The 21 business fields of an order line, in the same order as CSV_HEADER.
RAW_FIELDS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name", "sales", "quantity",
    "discount", "profit",
]

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_FIELDS])

# Numeric fields and the type each text is cast to.
DOUBLE_FIELDS = ["sales", "quantity", "discount", "profit"]
INT_FIELDS = ["postal_code"]

# Descriptive fields whose NULL becomes 'Unknown'.
TEXT_DEFAULT_FIELDS = [
    "customer_name", "segment", "country", "region", "category", "sub_category",
    "product_name", "ship_mode",
]

# The 28 columns of a clean order line, in order.
CLEAN_FIELDS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name", "sales", "quantity",
    "discount", "profit", "store_id", "order_year", "order_month", "order_day",
    "day_of_week", "is_weekend", "revenue",
]

# The fact table's columns, in order.
FACT_FIELDS = [
    "sales_id", "order_id", "order_date", "ship_date", "ship_mode", "product_key",
    "customer_key", "location_key", "date_key", "store_key", "sales", "quantity",
    "discount", "profit", "revenue", "order_year", "order_month", "order_day",
    "day_of_week", "is_weekend",
]

# What a reject report shows of a line that the fact refuses.
REJECT_FIELDS = ["row_id", "order_id", "order_date", "customer_id", "product_id", "city", "state", "store_id", "reasons"]

LOCATION_FIELDS = ["country", "state", "city", "postal_code", "region"]

# Money and quantity types at rest.
MEASURE_TYPES = {
    "sales": "decimal(15,2)",
    "quantity": "decimal(10,2)",
    "discount": "decimal(10,4)",
    "profit": "decimal(15,2)",
    "revenue": "decimal(15,2)",
}

DIMENSIONS = ["dim_product", "dim_customer", "dim_location", "dim_date", "dim_store"]
STAR_TABLES = DIMENSIONS + ["sales_fact"]


@dataclass
class Star:
    """A star schema as stored tables, plus the clean lines and rejects it came from."""

    dim_product: DataFrame
    dim_customer: DataFrame
    dim_location: DataFrame
    dim_date: DataFrame
    dim_store: DataFrame
    fact: DataFrame
    rejects: DataFrame
    clean: DataFrame
    extras: dict = field(default_factory=dict)

    def tables(self) -> dict:
        """The six stored tables by warehouse name."""
        return {
            "dim_product": self.dim_product,
            "dim_customer": self.dim_customer,
            "dim_location": self.dim_location,
            "dim_date": self.dim_date,
            "dim_store": self.dim_store,
            "sales_fact": self.fact,
        }
