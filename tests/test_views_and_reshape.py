"""Questions in SQL over named views; reshaping helpers on nested rows."""

from pyspark.sql import Row

from ledgerline.operators.reshape import flatten_struct, union_ragged
from ledgerline.plans import views


def test_questions_ignore_case_and_take_arguments(spark):
    tables = {"company": spark.createDataFrame([("A", 1), ("B", 2)], "ticker string, ticker_id int")}
    assert [r[0] for r in views.ask(spark, tables, "SELECT Ticker FROM COMPANY WHERE TICKER_ID = :id", id=2).collect()] == ["B"]


def test_flatten_struct_and_union_ragged(spark):
    # Made-up nested response rows: three levels, an empty struct and a list kept whole.
    df = spark.createDataFrame([Row(id=1, doc=Row(a=Row(b=Row(c="x"), d=[1, 2]), e=Row(), f="y"))])
    flat = flatten_struct(df, "doc")
    assert flat.columns == ["id", "a__b__c", "a__d", "f"]
    assert tuple(flat.first()) == (1, "x", [1, 2], "y")
    left = spark.createDataFrame([(1, "a")], "k int, x string")
    right = spark.createDataFrame([(2, 3.5)], "k int, y double")
    rows = sorted(tuple(r) for r in union_ragged([left, right]).collect())
    assert rows == [(1, "a", None), (2, None, 3.5)]
