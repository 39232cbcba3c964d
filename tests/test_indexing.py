from pyspark.sql import Window
from pyspark.sql import functions as F

from retailstar.functions.indexing import last_of_ntiles, row_index
from retailstar.operators.warehouse import surrogate_keys


def test_row_index_follows_sort_order(spark):
    df = spark.range(0, 997).select(((F.col("id") * 7919) % 997).alias("v")).repartition(13)
    got = [r.v for r in row_index(df, ["v"], "i").orderBy("i").collect()]
    assert got == sorted(got) and len(got) == 997
    idx = [r.i for r in row_index(df, ["v"], "i").collect()]
    assert sorted(idx) == list(range(1, 998))


def test_ntile_matches_builtin(spark):
    for n in [1, 2, 3, 4, 5, 7, 10, 33]:
        df = spark.range(1, n + 1)
        expected = [r.b for r in df.select(F.ntile(4).over(Window.orderBy("id")).alias("b")).orderBy("id").collect()]
        ends = [r.id for r in last_of_ntiles(df, 4)]
        got = [1 + sum(i > end for end in ends) for i in range(1, n + 1)]
        assert got == expected, n


def test_surrogate_keys_independent_of_partitioning(spark):
    ids = [("b",), ("a",), (None,), ("B",), ("a",), ("c ",)]
    one = spark.createDataFrame(ids, "customer_id string").coalesce(1)
    many = spark.createDataFrame(ids, "customer_id string").repartition(5)
    a = surrogate_keys(one, ["customer_id"], "key").orderBy("key").collect()
    b = surrogate_keys(many, ["customer_id"], "key").orderBy("key").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b] == [("B", 1), ("a", 2), ("b", 3), ("c ", 4)]
