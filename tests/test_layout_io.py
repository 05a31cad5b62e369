import os
from pyspark.sql import functions as F
from etlforge.operators.udf import apply_python
from etlforge.schemas import CUSTOMER_SCHEMA
from etlforge.sources.lines import read_delimited_files, read_parquet_evolving, read_text_files


def test_read_delimited_files_round_trip(spark, scratch):
    # Made-up extract files: one with a header line, one with a leftover name.
    os.makedirs(scratch + "/in")
    with open(scratch + "/in/a.csv", "w") as f:
        f.write("id,custfname,custlname,custage,custprofession\n1,Ann,Lee,30,Teacher\n2,Bo,X,4-5,Chef\n")
    with open(scratch + "/in/b.csv.tmp", "w") as f:
        f.write("3,Cy,Z,20,Chef\n")
    df = read_delimited_files(spark, scratch + "/in", CUSTOMER_SCHEMA, header="id,custfname,custlname,custage,custprofession",
                              path_glob="*.csv")
    assert [tuple(r) for r in df.collect()] == [(1, "Ann", "Lee", 30, "Teacher")]
    assert read_text_files(spark, scratch + "/in").count() == 4


def test_read_parquet_evolving(spark, scratch):
    spark.createDataFrame([(1, "a")], "id int, name string").write.parquet(scratch + "/t/p=1")
    spark.createDataFrame([(2, "b", "ios")], "id int, name string, os string").write.parquet(scratch + "/t/p=2")
    df = read_parquet_evolving(spark, scratch + "/t")
    assert set(df.columns) == {"id", "name", "os", "p"}
    assert sorted((r.id, r.os) for r in df.collect()) == [(1, None), (2, "ios")]


def test_apply_python(spark):
    df = spark.createDataFrame([(5,), (None,), (15,)], "age int")
    out = apply_python(df, "age", lambda a: None if a is None else ("Child" if a < 13 else "Teen"),
                       out="band").collect()
    assert [r.band for r in out] == ["Child", None, "Teen"]
    plan = apply_python(df, "age", str)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan


def test_read_json_documents_union_schema(spark, scratch):
    from etlforge.sources.json_docs import read_json_documents
    # Made-up visitor documents, one per file; the later one adds device.
    os.makedirs(scratch + "/docs")
    with open(scratch + "/docs/a.json", "w") as f:
        f.write('[\n {"id": 1, "name": "A", "pagevisit": ["home"]},\n {"id": 2, "name": "B", "pagevisit": null}\n]\n')
    with open(scratch + "/docs/b.json", "w") as f:
        f.write('[\n {"id": 3, "name": "C", "pagevisit": [], "device": {"os": "ios", "browser": "x"}}\n]\n')
    df = read_json_documents(spark, scratch + "/docs")
    assert set(df.columns) == {"id", "name", "pagevisit", "device"}
    rows = sorted(df.select("id", F.col("device.os").alias("os")).collect())
    assert [tuple(r) for r in rows] == [(1, None), (2, None), (3, "ios")]


def test_jdbc_partitioned_read(spark, scratch):
    from etlforge.sources import jdbc
    spark.conf.set("spark.etlforge.jdbc.url", f"jdbc:derby:{scratch}/db;create=true")
    try:
        jdbc.write_table(spark, spark.range(100).withColumnRenamed("id", "k"), "NUMS")
        jdbc.write_table(spark, spark.range(100, 110).withColumnRenamed("id", "k"), "NUMS", mode="append")
        df = jdbc.read_table(spark, "NUMS", partition_column="k", lower=0, upper=110, num_partitions=4)
        assert df.rdd.getNumPartitions() == 4
        assert sorted(r.k for r in df.collect()) == list(range(110))
    finally:
        spark.conf.unset("spark.etlforge.jdbc.url")
