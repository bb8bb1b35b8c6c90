import os

import pandas as pd
from pyspark.sql import functions as F
from tabstat.plans import ingest
from tabstat.plans.searches import remember
from tabstat.sources.tables import column_profile, list_tables, register_tables, with_file_position


def test_file_position_over_several_files(spark, scratch):
    # Three small files made up for the test; positions follow file name, then row order.
    for name, rows in (("b.parquet", [4, 5]), ("a.parquet", [1, 2, 3]), ("c.parquet", [6])):
        pd.DataFrame({"v": rows}).to_parquet(os.path.join(scratch, name))
    df = with_file_position(spark.read.parquet(scratch), "row_id", offset=10)
    got = sorted((r.row_id, r.v) for r in df.collect())
    assert got == [(10, 1), (11, 2), (12, 3), (13, 4), (14, 5), (15, 6)]


def test_column_profile_counts_nan_as_value(spark):
    # Made-up rows: a NaN, a null and a column name with a space.
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), None), (None, "y")], "`a b` double, s string")
    out = column_profile(df).toPandas().set_index("column_name")
    assert out.loc["a b", "non_null"] == 2 and out.loc["a b", "position"] == 1
    assert out.loc["s", "data_type"] == "string" and out.loc["s", "non_null"] == 2
    assert (out["rows"] == 3).all()


def test_student_ingest_validates_and_keeps_first(spark, scratch):
    src = os.path.join(scratch, "students.csv")
    # Student records made up for the test, including invalid and repeated ones.
    lines = [
        "student_id;school;sex;age;address;guardian;internet;absences;G1;G2;G3",
        "1;GP; f ;16;U;mother;yes;2;10;11;12",
        "2;GP;M;23;U;father;no;0;9;9;9",
        "3;MS;X;17;R;other;yes;;8;8;8",
        "4;MS;m;18;;father;yes;4;15;21;14",
        "1;GP;F;16;U;mother;yes;2;10;11;12",
        "5;GP;F;15;R;mother;no;1;0;0;0",
        "5;GP;F;15;R;father;no;1;0;0;0",
        "2;GP;M;23;U;father;no;0;9;9;9",
        "6;GP;F;16;U;mother;yes;two;10;11;12",
    ]
    with open(src, "w") as f:
        f.write("\n".join(lines) + "\n")
    out = ingest.ingest_students(spark, src, os.path.join(scratch, "out")).toPandas().set_index("student_id")
    assert sorted(out.index) == [1, 5]
    assert out.loc[1, "sex"] == "F"
    assert out.loc[5, "guardian"] == "mother"
    q = spark.read.parquet(os.path.join(scratch, "out", "quarantine")).toPandas().set_index("student_id")
    assert sorted(q.index) == [2, 3, 4, 6]
    assert q.loc[2, "reason"].startswith("age") and q.loc[3, "reason"].startswith("sex")
    assert q.loc[4, "reason"].startswith("G2") and q.loc[6, "reason"] == "field of the wrong type"


def test_remembered_results_follow_the_tables(spark, scratch):
    for name in ("wine_red", "wine_white"):
        spark.range(3).write.parquet(f"{scratch}/{name}.parquet")
    count = lambda: remember(spark, scratch, "rows", lambda: spark.read.parquet(f"{scratch}/wine_red.parquet").count())
    assert count() == 3
    spark.range(5).write.mode("overwrite").parquet(f"{scratch}/wine_red.parquet")
    assert count() == 5


def test_registered_tables_are_listed(spark, sf01):
    register_tables(spark, sf01, ["teams", "managers"])
    assert {"teams", "managers"} <= {r[0] for r in list_tables(spark).collect()}
