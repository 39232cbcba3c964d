"""retailstar: sales analytics on Spark.

Cleans a raw order-line feed, builds and audits a star schema, computes revenue,
product, customer and store KPIs, and forecasts daily sales. Every operator takes
and returns Spark DataFrames; nothing is collected to the driver.
"""

from retailstar.schema import Star

__all__ = ["Star"]
