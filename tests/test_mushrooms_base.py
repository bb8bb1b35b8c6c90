import pytest
from pyspark.sql.utils import PythonException

from tabstat.plans import mushrooms as mu
from tests.oracle import assert_matches_sql

SQL_CASES = [
    (mu.mushroom_constant_columns, mu.MUSHROOM_CONSTANT_COLUMNS_SQL),
    (mu.mushroom_missing_token_counts, mu.MUSHROOM_MISSING_TOKEN_COUNTS_SQL),
    (mu.mushroom_level_by_class_counts, mu.MUSHROOM_LEVEL_BY_CLASS_COUNTS_SQL),
    (mu.mushroom_train_test_split, mu.MUSHROOM_TRAIN_TEST_SPLIT_SQL),
    (mu.mushroom_label_codes, mu.MUSHROOM_LABEL_CODES_SQL),
    (mu.mushroom_frequency_codes, mu.MUSHROOM_FREQUENCY_CODES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, d), d, sql)


def test_split_share(spark, sf01):
    s = mu.mushroom_train_test_split(spark, sf01).toPandas()
    n = len(s)
    t = (s.split == "test").sum()
    assert abs(t - 0.2 * n) <= 4 * (0.16 * n) ** 0.5


def test_unknown_label_is_an_error(spark):
    # Made-up rows with an invalid class value.
    df = spark.createDataFrame([("e",), ("p",), ("x",)], "class string")
    with pytest.raises(Exception) as err:
        df.select(mu.label_code()).collect()
    assert "unknown class value" in str(err.value)
    assert not isinstance(err.value, PythonException)
