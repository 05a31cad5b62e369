import math
import random

import pytest
from pyspark.sql import functions as F

from helpers import same_rows
from etlforge.operators.cleanse import cleanse, filter_range
from etlforge.operators.dedup import keep_highest, keep_smallest_rest
from etlforge.operators.udf import apply_python
from etlforge.session import scoped_conf

ROWS = [(1, "b", 30), (1, "a", 30), (1, "z", None), (1, "c", 25),
        (2, None, None), (2, "x", None), (None, "n", 5), (None, "m", 7), (3, "q", 1)]
SCHEMA = "id int, name string, age int"


def test_keep_highest_is_independent_of_partitioning(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    want = {(1, "a", 30), (2, None, None), (None, "m", 7), (3, "q", 1)}
    for parts in (1, 3, 7):
        got = {tuple(r) for r in keep_highest(df.repartition(parts), ["id"], ["age"]).collect()}
        assert got == want


def test_keep_smallest_rest(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {tuple(r) for r in keep_smallest_rest(df, ["id", "age"]).collect()}
    assert (1, "a", 30) in got and (2, None, None) in got and len(got) == 7


def test_dedup_hot_key_reduced_before_shuffle(spark):
    df = spark.range(20000).select((F.col("id") % 2 * 0).alias("k"), F.col("id").alias("v"))
    plan = keep_highest(df, ["k"], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan and "WindowGroupLimit" in plan
    assert keep_highest(df, ["k"], ["v"]).collect()[0].v == 19999


def test_keep_highest_of_some_columns_is_the_same_row(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2, 3]), *(rng.choice([None, 1, 2]) for _ in range(4))) for _ in range(200)]
    df = spark.createDataFrame(rows + rows[:50], "k int, v int, a int, b int, c int")
    for columns in (["b", "k"], ["v"], ["k"], ["c", "a"]):
        assert same_rows(keep_highest(df, ["k"], ["v"], columns).collect(), keep_highest(df, ["k"], ["v"]).select(*columns).collect())


def test_cleanse_fills_before_recoding(spark):
    df = spark.createDataFrame([(1, None, None), (None, "x", "y"), (2, "L", "Musician")],
                               "id int, last string, prof string")
    out = cleanse(df, drop_subset=["id"], fill_value="na", fill_subset=["last", "prof"],
                  mapping={"na": "prof not defined", "Musician": "Music Director"},
                  map_subset=["prof"])
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, "na", "prof not defined"), (2, "L", "Music Director")]


def test_filter_range_drops_nulls(spark):
    df = spark.createDataFrame([(1, -1.0), (2, 0.0), (3, 10000.0), (4, None), (5, 10000.5)],
                               "k int, amt double")
    assert [r.k for r in filter_range(df, "amt", 0, 10000).orderBy("k").collect()] == [2, 3]


def test_scoped_conf_restores(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with scoped_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_user_function_sees_each_value_in_its_own_type(spark):
    df = spark.createDataFrame([(5,), (None,), (7,)], "x int").coalesce(1)
    out = apply_python(apply_python(df, "x", str, "string", "t"), "x", lambda v: v * 2, "int", "d")
    assert [tuple(r) for r in out.collect()] == [(5, "5", 10), (None, None, None), (7, "7", 14)]
