"""Video catalogue: tab-separated text with a header line in every file.

A video has one line per resolution. Fields by position: id, duration,
bitrate, vbitrate, height, width, fps, tags, codec, category, url; all text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.functions.text import whole_number
from etlforge.operators.masking import text_token
from etlforge.plans.inputs import landing_table
from etlforge.schemas import VIDEO_FIELDS
from etlforge.sinks import write_json, write_parquet, write_single_file
from etlforge.session import output_root
from etlforge.sources.delimited import split_positional
from etlforge.sources.lines import drop_header_lines

HEADER = "\t".join(VIDEO_FIELDS)
MUSIC = "Music"
COMEDY = "Comedy"
LONG_SECONDS = 100


def parse_videos(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Video rows: header lines removed wherever they occur, fields split on
    tab with empty fields kept as '' and missing positions null."""
    return split_positional(drop_header_lines(lines, header), VIDEO_FIELDS, "\t",
                            empty_as_null=False)


def video_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_videos(landing_table(spark, data_dir, "video_lines"))


def parse_video_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_rows(spark, data_dir)


def is_music(value: str = MUSIC) -> Column:
    """Any field equals ``value`` exactly (case and spaces matter)."""
    return F.array_contains(F.array(*[F.col(c) for c in VIDEO_FIELDS]), F.lit(value))


def is_long(seconds: int = LONG_SECONDS) -> Column:
    """Duration is a whole number above ``seconds``; bad durations are not long."""
    return F.coalesce(whole_number(F.col("duration")) > seconds, F.lit(False))


def is_comedy(text: str = COMEDY) -> Column:
    return F.coalesce(F.col("category").contains(text), F.lit(False))


def music_or_long(videos: DataFrame) -> DataFrame:
    return videos.where(F.coalesce(is_music(), F.lit(False)) | is_long())


def music_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_rows(spark, data_dir).where(F.coalesce(is_music(), F.lit(False)))


def long_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_rows(spark, data_dir).where(is_long())


def music_long_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Music rows followed by long rows, keeping every repeat. One scan: each
    row is emitted once per branch it belongs to."""
    videos = video_rows(spark, data_dir)
    branches = F.filter(F.array(F.when(F.coalesce(is_music(), F.lit(False)), F.lit(1)),
                                F.when(is_long(), F.lit(2))), lambda b: b.isNotNull())
    return videos.select("*", F.explode(branches).alias("_branch")).drop("_branch")


def music_long_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows that are Music or long: one filter and one distinct
    instead of a union of two scans."""
    return music_or_long(video_rows(spark, data_dir)).distinct()


def max_duration(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("duration").alias("max_duration_text"),
                    F.max(whole_number(F.col("duration"))).alias("max_duration_number"))


def music_long_max_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest duration of Music or long videos, as text and as a number.
    A maximum ignores repeats, so no distinct step is needed."""
    return max_duration(music_or_long(video_rows(spark, data_dir)))


def codecs_upper(rows: DataFrame) -> DataFrame:
    return rows.select(F.upper("codec").alias("codec")).distinct()


def music_long_codecs_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    return codecs_upper(music_or_long(video_rows(spark, data_dir)))


def comedy_stats(videos: DataFrame) -> DataFrame:
    d = whole_number(F.col("duration"))
    return videos.where(is_comedy()).agg(
        F.coalesce(F.sum(d), F.lit(0).cast("bigint")).alias("total_duration"),
        F.max(d).alias("max_duration"), F.min(d).alias("min_duration"))


def comedy_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return comedy_stats(video_rows(spark, data_dir))


def distinct_video_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_rows(spark, data_dir).select("category").distinct()


def top_by_duration_text(videos: DataFrame, n: int = 200) -> DataFrame:
    cols = ["id", "duration", "height", "category", "width"]
    return (videos.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in
                                           ["duration", "id", "height", "category", "width"]])
                  .limit(n))


def videos_by_duration_top200(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_by_duration_text(video_rows(spark, data_dir), 200)


def codec_count_min_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_rows(spark, data_dir).groupBy("codec").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(whole_number(F.col("duration"))).alias("min_duration"))


def category_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable integer token per distinct category."""
    cats = video_rows(spark, data_dir).select("category").distinct()
    return cats.select("category", text_token(F.col("category")).alias("token"))


def masked_categories(videos: DataFrame) -> DataFrame:
    return videos.select("id", "duration", "height",
                         text_token(F.col("category")).alias("category_token"), "width")


def masked_category_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write id, duration, height, category token and width of every row as
    one '|'-separated file; returns the exported rows."""
    rows = masked_categories(video_rows(spark, data_dir))
    out = out_dir or output_root(spark) + "/videos/masked_categories"
    write_single_file(rows, out, sep="|")
    return rows


def video_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Music rows, long rows and distinct rows of their union in one pass:
    distinct candidate rows carry their multiplicity and flags."""
    candidates = music_or_long(video_rows(spark, data_dir))
    grouped = candidates.groupBy(*VIDEO_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    music, long_ = F.coalesce(is_music(), F.lit(False)), is_long()
    return grouped.agg(
        F.coalesce(F.sum(F.when(music, F.col("_n"))), F.lit(0).cast("bigint")).alias("music_rows"),
        F.coalesce(F.sum(F.when(long_, F.col("_n"))), F.lit(0).cast("bigint")).alias("long_rows"),
        F.count(F.lit(1)).alias("union_distinct_rows"))


def video_catalog_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue job: write the duration, codec, Comedy, category and
    top-200 reports and the masked export, and return the distinct Music or
    long rows projected to id, category, codec and duration."""
    out = out_dir or output_root(spark) + "/videos"
    videos = video_rows(spark, data_dir).persist()
    try:
        united = music_or_long(videos).distinct()
        write_json(max_duration(united), out + "/max_duration")
        write_json(codecs_upper(united), out + "/codecs_upper")
        write_json(comedy_stats(videos), out + "/comedy_stats")
        write_json(videos.select("category").distinct(), out + "/categories")
        write_json(top_by_duration_text(videos, 200), out + "/top200_by_duration")
        write_single_file(masked_categories(videos), out + "/masked_categories", sep="|")
        write_parquet(united.select("id", "category", "codec", "duration"), out + "/music_or_long")
    finally:
        videos.unpersist()
    return spark.read.parquet(out + "/music_or_long")


def video_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video id: catalogue lines, distinct resolutions (heights), the
    largest whole-number height, and how many distinct durations and
    categories its lines carry; the lines of one video should agree, so
    counts above one point at catalogue errors."""
    height = whole_number(F.col("height"))
    return video_rows(spark, data_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("height").alias("resolutions"),
        F.max(height).alias("max_height"), F.count_distinct("duration").alias("durations"),
        F.count_distinct("category").alias("categories"))


# -- reference SQL (DuckDB) ------------------------------------------------

VIDEO_ROWS_SQL = """
SELECT f[1] AS id, f[2] AS duration, f[3] AS bitrate, f[4] AS vbitrate, f[5] AS height,
       f[6] AS width, f[7] AS fps, f[8] AS tags, f[9] AS codec, f[10] AS category, f[11] AS url
FROM (SELECT string_split(line, chr(9)) AS f FROM video_lines
      WHERE line <> concat_ws(chr(9), 'id', 'duration', 'bitrate', 'vbitrate', 'height', 'width',
                              'fps', 'tags', 'codec', 'category', 'url')) AS s
"""

_IS_MUSIC = ("coalesce(list_contains([id, duration, bitrate, vbitrate, height, width, fps, tags, "
             "codec, category, url], 'Music'), false)")
_WHOLE = "CASE WHEN regexp_full_match(duration, '[0-9]+') THEN TRY_CAST(duration AS BIGINT) END"
_IS_LONG = f"coalesce(({_WHOLE}) > 100, false)"

MUSIC_VIDEOS_SQL = f"SELECT * FROM ({VIDEO_ROWS_SQL}) AS v WHERE {_IS_MUSIC}"
LONG_VIDEOS_SQL = f"SELECT * FROM ({VIDEO_ROWS_SQL}) AS v WHERE {_IS_LONG}"
MUSIC_LONG_UNION_ALL_SQL = f"{MUSIC_VIDEOS_SQL} UNION ALL {LONG_VIDEOS_SQL}"
MUSIC_LONG_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({VIDEO_ROWS_SQL}) AS v WHERE {_IS_MUSIC} OR {_IS_LONG}"

MUSIC_LONG_MAX_DURATION_SQL = f"""
SELECT max(duration) AS max_duration_text, max({_WHOLE}) AS max_duration_number
FROM ({MUSIC_LONG_DISTINCT_SQL}) AS d
"""

MUSIC_LONG_CODECS_UPPER_SQL = f"SELECT DISTINCT upper(codec) AS codec FROM ({MUSIC_LONG_DISTINCT_SQL}) AS d"

COMEDY_DURATION_STATS_SQL = f"""
SELECT CAST(coalesce(sum({_WHOLE}), 0) AS BIGINT) AS total_duration,
       max({_WHOLE}) AS max_duration, min({_WHOLE}) AS min_duration
FROM ({VIDEO_ROWS_SQL}) AS v WHERE coalesce(contains(category, 'Comedy'), false)
"""

DISTINCT_VIDEO_CATEGORIES_SQL = f"SELECT DISTINCT category FROM ({VIDEO_ROWS_SQL}) AS v"

VIDEOS_BY_DURATION_TOP200_SQL = f"""
SELECT id, duration, height, category, width FROM ({VIDEO_ROWS_SQL}) AS v
ORDER BY duration ASC NULLS FIRST, id ASC NULLS FIRST, height ASC NULLS FIRST,
         category ASC NULLS FIRST, width ASC NULLS FIRST
LIMIT 200
"""

CODEC_COUNT_MIN_DURATION_SQL = f"""
SELECT codec, count(*) AS row_count, min({_WHOLE}) AS min_duration
FROM ({VIDEO_ROWS_SQL}) AS v GROUP BY codec
"""

_TOKEN = "CAST(('0x' || substr(md5(category), 1, 15)) AS BIGINT)"

CATEGORY_TOKENS_SQL = f"SELECT DISTINCT category, {_TOKEN} AS token FROM ({VIDEO_ROWS_SQL}) AS v"

MASKED_CATEGORY_EXPORT_SQL = f"""
SELECT id, duration, height, {_TOKEN} AS category_token, width FROM ({VIDEO_ROWS_SQL}) AS v
"""

VIDEO_FILTER_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({MUSIC_VIDEOS_SQL}) AS m) AS music_rows,
       (SELECT count(*) FROM ({LONG_VIDEOS_SQL}) AS l) AS long_rows,
       (SELECT count(*) FROM ({MUSIC_LONG_DISTINCT_SQL}) AS d) AS union_distinct_rows
"""

VIDEO_CATALOG_REPORT_SQL = f"SELECT id, category, codec, duration FROM ({MUSIC_LONG_DISTINCT_SQL}) AS d"

VIDEO_RESOLUTIONS_SQL = f"""
SELECT id, count(*) AS lines, count(DISTINCT height) AS resolutions,
       max(CASE WHEN regexp_full_match(height, '[0-9]+') THEN TRY_CAST(height AS BIGINT) END)
           AS max_height,
       count(DISTINCT duration) AS durations, count(DISTINCT category) AS categories
FROM ({VIDEO_ROWS_SQL}) AS v GROUP BY id
"""
