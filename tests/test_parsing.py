import datetime

import pytest
from pyspark.sql import functions as F

from retailstar.functions.parsing import DATE_LAYOUTS, parse_date, to_double, to_int, to_long

D = datetime.date


@pytest.mark.parametrize(
    "text,expected",
    [
        ("03-04-2021", D(2021, 3, 4)), ("3-4-2021", D(2021, 3, 4)), ("3/4/2021", D(2021, 3, 4)),
        ("03/04/2021", D(2021, 3, 4)), ("2021-03-04", D(2021, 3, 4)), ("25-03-2021", D(2021, 3, 25)),
        ("25/3/2021", D(2021, 3, 25)), ("2/29/2020", D(2020, 2, 29)), ("05-03-2021", D(2021, 5, 3)),
        ("25-3-2021", None), ("2021-3-4", None), ("02-30-2021", None), ("3/4/21", None), ("Mar 4 2021", None),
        ("2021-03-04 10:00:00", None), (" 03-04-2021", None), ("", None), ("unknown", None), (None, None),
        ("2/29/2021", None), ("31/12/2021", D(2021, 12, 31)), ("13-13-2021", None),
        ("2021-03-04\n", None), ("3/4/2021\n", None),
    ],
)
def test_parse_date_layouts(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    fast, listed = df.select(parse_date(F.col("t")), parse_date(F.col("t"), DATE_LAYOUTS)).first()
    assert fast == expected
    assert listed == expected


@pytest.mark.parametrize(
    "text,expected",
    [(" 7.5 ", 7.5), ("1e3", 1000.0), ("1,200.5", None), ("NaN", None), ("Infinity", None), ("n/a", None),
     ("20%", None), ("two", None), ("", None), (None, None), ("-3.25", -3.25), ("+.5", 0.5), ("1e400", None),
     ("5d", None)],
)
def test_to_double(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(to_double(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("01234", 1234), ("12.5", None), ("A1B 2C3", None), (" -7 ", -7), ("99999999999", None), ("", None)],
)
def test_to_int(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(to_int(F.col("t"))).first()[0] == expected


def test_to_long_rejects_junk(spark):
    rows = spark.createDataFrame([("R-0",), ("123.0",), ("",), (" 42",)], "t string").select(to_long(F.col("t"))).collect()
    assert [r[0] for r in rows] == [None, None, None, 42]


@pytest.mark.parametrize("text", ["01-02-0000", "1/2/0000", "0000-01-02"])
def test_there_is_no_year_0(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(parse_date(F.col("t"))).first()[0] is None


def test_a_date_is_taken_apart_once_per_reading():
    """Repeats inside a condition are computed again for every row."""
    assert str(parse_date(F.col("t"))).lower().count("split") <= 4 * 3
