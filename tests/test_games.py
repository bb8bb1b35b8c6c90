import pytest

from tabstat.functions.numeric import coerce_int


def test_week_coercion(spark):
    rows = [("1",), ("17",), ("3.7",), ("-2.5",), ("WildCard",), ("NaN",), ("",), (None,), ("wk 5",), (" 12 ",), ("5d",), ("Infinity",)]
    df = spark.createDataFrame(rows, "w string")
    got = [r[0] for r in df.select(coerce_int("w", 99)).collect()]
    assert got == [1, 17, 3, -2, 99, 99, 99, 99, 99, 12, 99, 99]
