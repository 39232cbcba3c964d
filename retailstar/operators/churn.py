"""Chance that a customer stops buying, learned from how customers went on after earlier dates.

Customers with alike buying are counted together, so the fit sees a table whose size depends on the
number of classes and not on the number of customers. Its counts are whole numbers: equal data give
equal probabilities, however the rows are spread.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.schema import Star
from retailstar.session import materialize

#: Days without a purchase after which a customer counts as lapsed.
HORIZON = 90
#: Earlier dates to learn from, a quarter apart: two years, so that every season is seen twice.
QUARTERS = 8
#: What is known of a customer at a date, each as a class from 0 to the number given here, less one.
CLASSES = {"idle": 14, "lately": 8, "last_year": 12, "known_for": 14, "season": 4}


def _doublings(count: Column, classes: int) -> Column:
    """0, 1, 2-3, 4-7, ... as 0, 1, 2, 3, ...; the last class has no upper end."""
    return F.least(F.ceil(F.log2(count + 1)), F.lit(classes - 1)).cast("int")


def quarters_before(as_of: dt.date, quarters: int) -> list[dt.date]:
    """The dates 0, 3, 6, ... months before a date, on the first of the month if as_of is later in it."""
    months = as_of.year * 12 + as_of.month - 1
    return [as_of] + [dt.date((months - 3 * q) // 12, (months - 3 * q) % 12 + 1, 1) for q in range(1, quarters + 1)]


def buying_states(star: Star, dates: list[dt.date], horizon: int = HORIZON) -> DataFrame:
    """What was known of every customer at each date, from purchases before it, and whether the customer lapsed.

    Returns customer_key, quarter (place of the date in `dates`), total_orders, last_purchase_date,
    the CLASSES and lapsed: no purchase on the date or in the horizon - 1 days after it. The fact is
    aggregated once for all dates.
    """
    orders = star.fact.select("customer_key", "order_id", F.to_date("order_date").alias("day")).distinct()
    day, sums = F.col("day"), []
    for q, date in enumerate(dates):
        at, before = F.lit(date), F.col("day") < F.lit(date)
        sums += [
            F.max(F.when(before, day)).alias(f"last_{q}"),
            F.count_if(before & (day >= F.date_sub(at, horizon))).alias(f"lately_{q}"),
            F.count_if(before & (day >= F.date_sub(at, 365))).alias(f"year_{q}"),
            F.count_if(~before & (day < F.date_add(at, horizon))).alias(f"later_{q}"),
        ]
    distinct = F.count_distinct(F.when(day < F.lit(dates[0]), F.col("order_id")))
    per = orders.groupBy("customer_key").agg(F.min("day").alias("first"), distinct.alias("total_orders"), *sums)
    states = [
        F.struct(
            F.lit(q).alias("quarter"),
            F.col(f"last_{q}").alias("last_purchase_date"),
            _doublings(F.datediff(F.lit(date), f"last_{q}"), CLASSES["idle"]).alias("idle"),
            _doublings(F.col(f"lately_{q}"), CLASSES["lately"]).alias("lately"),
            _doublings(F.col(f"year_{q}"), CLASSES["last_year"]).alias("last_year"),
            _doublings(F.datediff(F.lit(date), "first"), CLASSES["known_for"]).alias("known_for"),
            F.lit((date.month - 1) // 3).alias("season"),
            (F.col(f"later_{q}") == 0).alias("lapsed"),
        )
        for q, date in enumerate(dates)
    ]
    return per.select("customer_key", "total_orders", F.inline(F.array(*states))).where("last_purchase_date is not null")


class ChurnModel:
    """Logistic regression over the classes of customers."""

    def __init__(self, fitted: LogisticRegressionModel):
        self.fitted = fitted

    @staticmethod
    def _features(rows: DataFrame) -> DataFrame:
        flags = [(F.col(name) == place).cast("double") for name, classes in CLASSES.items() for place in range(classes)]
        return rows.withColumn("features", array_to_vector(F.array(*flags)))

    @classmethod
    def fit(cls, states: DataFrame) -> "ChurnModel":
        """Learn from rows of buying_states.

        One more customer, of no class and half lapsed, keeps the fit defined if there are no rows or only one outcome.
        """
        counted = states.groupBy(*CLASSES, "lapsed").agg(F.count(F.lit(1)).cast("double").alias("customers"))
        nobody = states.sparkSession.createDataFrame(
            [(*[-1] * len(CLASSES), lapsed, 0.5) for lapsed in (False, True)], counted.schema)
        table = counted.unionByName(nobody).repartition(1).sortWithinPartitions(*CLASSES, "lapsed")
        table = materialize(table.withColumn("label", F.col("lapsed").cast("double")))
        total = table.agg(F.sum("customers")).first()[0]
        regression = LogisticRegression(weightCol="customers", regParam=1 / total, standardization=False, maxIter=200)
        return cls(regression.fit(cls._features(table)))

    def predict(self, states: DataFrame) -> DataFrame:
        """Add churn_probability."""
        scored = self.fitted.transform(self._features(states))
        return scored.select(*states.columns, vector_to_array("probability")[1].alias("churn_probability"))

    def save(self, path: str) -> None:
        self.fitted.write().save(path)

    @classmethod
    def load(cls, path: str) -> "ChurnModel":
        return cls(LogisticRegressionModel.load(path))


def churn_errors(scored: DataFrame) -> DataFrame:
    """customers, lapsed_share, squared_error (mean) and share_error, the error if all were given the true share."""
    lapsed = F.col("lapsed").cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("customers"), F.avg(lapsed).alias("lapsed_share"),
        F.avg(F.pow(F.col("churn_probability") - lapsed, 2)).alias("squared_error"), F.var_pop(lapsed).alias("share_error"))


def predict_churn(star: Star, as_of: dt.date, model_dir: str | None = None, errors_dir: str | None = None) -> DataFrame:
    """Every customer who bought before as_of, with the chance to buy nothing in the next HORIZON days.

    Returns customer_id, total_orders, last_purchase_date, churn_probability and lapsed, which tells
    what happened as far as the star reaches. Only purchases before as_of are learned from.

    The fitted model goes to model_dir and serves later dates too: ChurnModel.load(model_dir).predict(
    buying_states(star, [date])). errors_dir receives churn_errors of the last quarter before as_of,
    predicted by a model that knows only earlier ones.
    """
    states = materialize(buying_states(star, quarters_before(as_of, QUARTERS)))
    if errors_dir:
        earlier = ChurnModel.fit(states.where("quarter > 1"))
        churn_errors(earlier.predict(states.where("quarter = 1"))).write.parquet(errors_dir)
    model = ChurnModel.fit(states.where("quarter > 0"))
    if model_dir:
        model.save(model_dir)
    customers = star.dim_customer.select("customer_key", "customer_id")
    return model.predict(states.where("quarter = 0")).join(customers, "customer_key").select(
        "customer_id", "total_orders", "last_purchase_date", "churn_probability", "lapsed")

