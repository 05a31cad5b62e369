"""Declared schemas of the landing data sets."""

from pyspark.sql import types as T

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("custfname", T.StringType()),
    T.StructField("custlname", T.StringType()),
    T.StructField("custage", T.ShortType()),
    T.StructField("custprofession", T.StringType()),
])

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("txnid", T.IntegerType()),
    T.StructField("dt", T.StringType()),
    T.StructField("custid", T.IntegerType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("spendby", T.StringType()),
])

# Video catalogue fields by position; every field stays text.
VIDEO_FIELDS = ["id", "duration", "bitrate", "vbitrate", "height", "width",
                "fps", "tags", "codec", "category", "url"]
VIDEO_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in VIDEO_FIELDS])

QUOTE_SCHEMA = T.StructType([
    T.StructField("exn", T.StringType()),
    T.StructField("stock", T.StringType()),
    T.StructField("price", T.FloatType()),
])

DEVICE_TYPE = T.StructType([
    T.StructField("os", T.StringType()),
    T.StructField("browser", T.StringType()),
])

# Visitor records; documents from mid-2024 on add the device struct.
VISIT_SCHEMA_V1 = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("pagevisit", T.ArrayType(T.StringType())),
])
VISIT_SCHEMA_V2 = T.StructType(VISIT_SCHEMA_V1.fields + [T.StructField("device", DEVICE_TYPE)])

# A landing text file as a table of lines.
LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
