import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import lines_df
from etlforge.functions.text import glob_to_regex, plain_number_text
from etlforge.plans.customers import parse_customers
from etlforge.plans.transactions import parse_transactions
from etlforge.plans.videos import HEADER, music_or_long, parse_videos
from etlforge.sources.delimited import infer_delimited, malformed_lines, parse_delimited
from etlforge.sources.lines import lines_matching, lines_under
from etlforge.schemas import CUSTOMER_SCHEMA

# Made-up customer lines for the test, including malformed ones.
CUSTOMER_LINES = [
    "1,Ann,Lee,30,Teacher",
    "2,Bo,Van Dyke,-25,Musician",
    ",Cy,,,",
    "3,Dee,Ray, 33,Pilot",          # age with a space: malformed
    "4,Ed,Fox,4-5,Chef",            # malformed age
    "5,Flo,Gil,40000,Chef",         # age out of smallint range
    "C6,Gus,Hay,20,Chef",           # malformed id
    "7,Ida,Ivy",                    # 3 fields
    "8,Jo,Kay,20,Chef,VIP",         # 6 fields
    "9,Ña,Taña,12,Teacher ",        # Unicode and trailing space kept
    "2147483648,Big,Id,20,Chef",    # id out of int range
]


def test_parse_customers_drops_malformed(spark):
    rows = parse_customers(lines_df(spark, CUSTOMER_LINES)).collect()
    assert [tuple(r) for r in rows] == [
        (1, "Ann", "Lee", 30, "Teacher"),
        (2, "Bo", "Van Dyke", -25, "Musician"),
        (None, "Cy", None, None, None),
        (9, "Ña", "Taña", 12, "Teacher "),
    ]
    assert parse_customers(lines_df(spark, CUSTOMER_LINES)).schema == CUSTOMER_SCHEMA


def test_malformed_lines_are_the_complement(spark):
    df = lines_df(spark, CUSTOMER_LINES)
    bad = malformed_lines(df, CUSTOMER_SCHEMA).select("line_no").collect()
    assert sorted(r[0] for r in bad) == [4, 5, 6, 7, 8, 9, 11]


def test_failfast_raises_on_bad_line(spark):
    with pytest.raises(Exception, match="Malformed record"):
        parse_customers(lines_df(spark, CUSTOMER_LINES), mode="FAILFAST").collect()
    good = parse_customers(lines_df(spark, CUSTOMER_LINES[:3]), mode="FAILFAST").count()
    assert good == 3


def test_permissive_nulls_bad_fields(spark):
    rows = parse_customers(lines_df(spark, ["4,Ed,Fox,4-5,Chef"]), mode="PERMISSIVE").collect()
    assert tuple(rows[0]) == (4, "Ed", "Fox", None, "Chef")


def test_parse_transactions_amounts(spark):
    # Made-up transaction lines for the test.
    lines = ["1,01-05-2023,10,12.50,Cat,Prod,City ,St,Cash",
             "2,2023-01-05,,-3,Cat,Prod,City,St,cash",
             "3,,11,,Cat,Prod,City,St,cash",
             "4,01-05-2023,12,$12.50,Cat,Prod,City,St,cash",
             "T5,01-05-2023,12,1.0,Cat,Prod,City,St,cash",
             "6,01-05-2023,12,1e3,Cat,Prod,City,St,cash",
             "7,01-05-2023,12,1.0,Cat,Prod,City"]
    rows = parse_transactions(lines_df(spark, lines)).collect()
    assert [(r.txnid, r.amt, r.city, r.custid) for r in rows] == [
        (1, 12.5, "City ", 10), (2, -3.0, "City", None), (3, None, "City", 11),
        (6, 1000.0, "City", 12)]


def test_video_rows_split_and_header(spark):
    lines = [HEADER, "a\t12\t1\t2\t3\t4\t5\t\th264\tMusic\tu", HEADER,
             "b\tn/a\t1\t2\t3\t4\t5\t"]
    rows = parse_videos(lines_df(spark, lines)).collect()
    assert len(rows) == 2
    assert rows[0].tags == "" and rows[0].category == "Music"
    assert rows[1].tags == "" and rows[1].codec is None and rows[1].url is None


def test_infer_types(spark):
    rows = lines_df(spark, ["A~1~2.5", "B~2~", "c~3~n/a"])
    df = infer_delimited(rows, "~")
    assert [f.dataType for f in df.schema.fields] == [T.StringType(), T.IntegerType(), T.StringType()]
    df2 = infer_delimited(lines_df(spark, ["A~1~2.5", "B~2~"]), "~")
    assert df2.schema.fields[2].dataType == T.DoubleType()


def test_glob_and_folders(spark):
    paths = ["landing/txns/2024-01-02/a.csv", "landing/txns/2024-01-02/a.csv.tmp",
             "landing/txns/2024-02-03/b.csv", "landing/txns/2024-03-01/c.csv"]
    df = spark.createDataFrame([(p, 1, "x") for p in paths], "path string, line_no bigint, line string")
    got = {r.path for r in lines_matching(df, "landing/txns/*/*.csv").collect()}
    assert got == {paths[0], paths[2], paths[3]}
    got = {r.path for r in lines_under(df, ["landing/txns/2024-01-*", "landing/txns/2024-02-*"]).collect()}
    assert got == set(paths[:3])
    assert glob_to_regex("a/{b,c}?.csv") == r"^a/(b|c)[^/]\.csv$"


def test_plain_number_text(spark):
    df = spark.createDataFrame([(1.2345678e7,), (1e-5,), (46.0,), (-0.5,), (None,), (1e21,), (-1.25e-20,), (415090.0,), (-0.0,), (1.2345e7,)], "x double")
    got = [r[0] for r in df.select(plain_number_text(F.col("x"), T.DoubleType())).collect()]
    assert got == ["12345678", "0.00001", "46", "-0.5", None, "1" + "0" * 21, "-0." + "0" * 19 + "125", "415090", "0", "12345000"[:5] + "000"]


def test_parse_keeps_source_columns(spark):
    df = parse_delimited(lines_df(spark, ["1,a,b,2,c"]), CUSTOMER_SCHEMA, keep=("path", "line_no"))
    assert df.columns[:2] == ["path", "line_no"]


def test_business_dates(spark):
    from etlforge.functions.dates import date_from_path, mdy_date
    df = spark.createDataFrame(
        [("01-05-2023", "landing/txns/2023-01-07/t.csv"), ("02-30-2023", "x/2023-02-31/t.csv"),
         ("1-5-2023", "landing/t.csv"), ("2023-01-05", "2023-01-07/t.csv"), (None, None)],
        "dt string, path string")
    got = [tuple(r) for r in df.select(mdy_date(F.col("dt")), date_from_path(F.col("path"))).collect()]
    import datetime as d
    assert got == [(d.date(2023, 1, 5), d.date(2023, 1, 7)), (None, None), (None, None),
                   (None, d.date(2023, 1, 7)), (None, None)]


def plan_of(df):
    return df._jdf.queryExecution().toString().split("== Optimized Logical Plan ==")[1]


def test_filters_on_fields_split_each_line_once(spark):
    lines = spark.createDataFrame([("v1\t200\tx",), ("Music",), ("v3\t5",)], "line string")
    found = music_or_long(parse_videos(lines))
    assert plan_of(found).split("== Physical Plan ==")[0].count("split(") == 1
    assert sorted(r.id for r in found.collect()) == ["Music", "v1"]


def test_fixed_part_of_paths_reaches_the_scan(spark, scratch):
    spark.createDataFrame([("landing/txns/2024-01-01/a.csv", "x")], "path string, line string").write.parquet(scratch + "/lines")
    lines = spark.read.parquet(scratch + "/lines")
    found = lines_under(lines, ["landing/txns/2024-01-*", "landing/txns/2024-02-03/"])
    assert "StringStartsWith(path,landing/txns/2024-02-03)" in plan_of(found)
    assert found.count() == 1 and lines_under(lines, []).count() == 0
