"""Customer extract: parse, deduplicate, cleanse, enrich, band and report.

The customer extract is comma-separated text without header or quoting:
``id, custfname, custlname, custage, custprofession``. Lines with the wrong
field count or a bad id or age are malformed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.functions.bands import band_age_three, band_age_two
from etlforge.operators.cleanse import cleanse, recode
from etlforge.operators.dedup import keep_highest, keep_smallest_rest
from etlforge.operators.stats import correlation, covariance, frequent_items, sample_by_key
from etlforge.operators.stats import profile_columns, summary_stats
from etlforge.operators.udf import apply_python
from etlforge.plans.inputs import landing_table
from etlforge.schemas import CUSTOMER_SCHEMA
from etlforge.session import as_of_timestamp, run_as_of
from etlforge.sources.delimited import malformed_lines, parse_delimited, split_positional

# Whole-value profession recoding applied by the cleansing step.
PROFESSION_MAP = {"Therapist": "Physician", "Musician": "Music Director",
                  "na": "prof not defined"}
FILL_VALUE = "na"
SOURCE_SYSTEM = "Retail"

ENRICHED_COLUMNS = ["id", "custprofession", "custage", "src", "curdt", "loadts", "nameprof",
                    "custfname", "curdtstr", "year", "dtfmt", "agegroup"]


# -- parsing ---------------------------------------------------------------

def parse_customers(lines: DataFrame, mode: str = "DROPMALFORMED") -> DataFrame:
    """Customer lines typed under the declared five-column schema."""
    return parse_delimited(lines, CUSTOMER_SCHEMA, ",", mode)


def customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_customers(landing_table(spark, data_dir, "cust_lines"))


def parsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed customer line, repeats kept."""
    return customer_rows(spark, data_dir)


def malformed_customer_lines(lines: DataFrame) -> DataFrame:
    return malformed_lines(lines, CUSTOMER_SCHEMA, ",").select("path", "line_no", "line")


def customers_failfast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed customers, but the job fails on the first malformed line."""
    return parse_customers(landing_table(spark, data_dir, "cust_lines"), mode="FAILFAST")


def customers_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer line: unreadable fields are null and malformed lines
    stand whole in ``bad_line``."""
    return parse_delimited(landing_table(spark, data_dir, "cust_lines"), CUSTOMER_SCHEMA, ",",
                           mode="PERMISSIVE", bad_line="bad_line")


def customer_by_id(spark: SparkSession, data_dir: str, customer_id: int | None = 10000001) -> DataFrame:
    """The customer with this id, by default the store's walk-in account. The
    id is filtered before rows are compared, so only its lines are sorted."""
    return dedup_customers_by_age(spark, data_dir).where(F.col("id") == F.lit(customer_id).cast("int"))


def name_age_group(age: int) -> str:
    return "Children" if age < 13 else "Teen" if age <= 18 else "Adults"


def customers_user_function(spark: SparkSession, data_dir: str, column: str = "custage",
                            functions: dict[str, tuple[Callable, str]] | None = None) -> DataFrame:
    """Parsed customers with a new column for each of the user's functions of
    one value, given by name with their result types."""
    rows = customer_rows(spark, data_dir)
    for name, (function, kind) in (functions or {"agegroup": (name_age_group, "string"), "agetext": (str, "string")}).items():
        rows = apply_python(rows, column, function, kind, out=name)
    return rows


def customers_untyped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into five text fields ``_c0.._c4``; nothing dropped."""
    lines = landing_table(spark, data_dir, "cust_lines")
    return split_positional(lines, [f"_c{i}" for i in range(5)], ",", empty_as_null=True)


# -- deduplication and cleansing ------------------------------------------

def dedup_by_age(customers: DataFrame) -> DataFrame:
    """One line per id (null ids form one group): highest age, null lowest,
    ties by the smallest names and profession, null first."""
    return keep_highest(customers, ["id"], ["custage"])


def dedup_by_id_age(customers: DataFrame) -> DataFrame:
    """One line per (id, age) pair; the smallest names and profession win."""
    return keep_smallest_rest(customers, ["id", "custage"])


def cleanse_customers(deduped: DataFrame) -> DataFrame:
    """Drop the null id, fill missing last name and profession with 'na',
    then recode professions."""
    return cleanse(deduped, drop_subset=["id"], fill_value=FILL_VALUE,
                   fill_subset=["custlname", "custprofession"],
                   mapping=PROFESSION_MAP, map_subset=["custprofession"])


def dedup_customers_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_by_age(customer_rows(spark, data_dir))


def dedup_customers_by_id_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_by_id_age(customer_rows(spark, data_dir))


def cleansed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse_customers(dedup_by_age(customer_rows(spark, data_dir)))


# -- enrichment ------------------------------------------------------------

def _audit_columns(as_of: str) -> dict:
    ts = as_of_timestamp(as_of)
    curdt = F.to_date(ts)
    return {
        "src": F.lit(SOURCE_SYSTEM),
        "curdt": curdt,
        "loadts": ts,
        "curdtstr": F.date_format(curdt, "yy/MM"),
        "year": F.year(curdt),
        # 12-hour clock on a date: always ends in 12:00:00, as published.
        "dtfmt": F.date_format(curdt, "yyyy/MM/dd hh:mm:ss"),
    }


def _enrich(df: DataFrame, age, band, as_of: str) -> DataFrame:
    audit = _audit_columns(as_of)
    nameprof = F.concat(F.col("custlname"), F.lit(" is a "), F.col("custprofession"))
    cols = {
        "id": F.col("id"),
        "custprofession": F.col("custprofession"),
        "custage": age,
        **audit,
        "nameprof": nameprof,
        # The first word of the last name: the published name field.
        "custfname": F.substring_index(nameprof, " ", 1),
    }
    cols["agegroup"] = band(age)
    return df.select(*[cols[c].alias(c) for c in ENRICHED_COLUMNS])


def enrich_customers(cleansed: DataFrame, as_of: str) -> DataFrame:
    """Source tag, load date and time, name-profession text, formatted dates
    and the three-way age band (a null age counts as 0)."""
    age = F.coalesce(F.col("custage").cast("int"), F.lit(0))
    return _enrich(cleansed, age, band_age_three, as_of)


def enrich_customers_inline(pairs: DataFrame, as_of: str) -> DataFrame:
    """Variant enrichment: professions recoded but nothing filled, the age's
    sign dropped, and the two-way age band."""
    recoded = pairs.withColumn("custprofession", recode(F.col("custprofession"), PROFESSION_MAP))
    age = F.coalesce(F.abs(F.col("custage").cast("int")), F.lit(0))
    return _enrich(recoded, age, band_age_two, as_of)


def enriched_customers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    as_of = run_as_of(spark, as_of)
    return enrich_customers(cleansed_customers(spark, data_dir), as_of)


def enriched_customers_inline(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    as_of = run_as_of(spark, as_of)
    return enrich_customers_inline(dedup_by_id_age(customer_rows(spark, data_dir)), as_of)


# -- banding ---------------------------------------------------------------

def band_age_three_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way band of every distinct age."""
    ages = customer_rows(spark, data_dir).select("custage").distinct()
    return ages.select("custage", band_age_three(F.col("custage")).alias("agegroup"))


def band_age_two_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way band of every distinct age."""
    ages = customer_rows(spark, data_dir).select("custage").distinct()
    return ages.select("custage", band_age_two(F.col("custage")).alias("agegroup"))


# -- aggregation -----------------------------------------------------------

def age_report(enriched: DataFrame, keep_groups: list[str] | None = None,
               drop_groups: list[str] | None = None, min_avg_age: float = 35) -> DataFrame:
    """Per (year, agegroup, profession): load-date range, mean age (twice, as
    published) and distinct ages; groups averaging over ``min_avg_age``."""
    df = enriched
    if keep_groups is not None:
        df = df.where(F.col("agegroup").isin(keep_groups))
    if drop_groups is not None:
        df = df.where(~F.col("agegroup").isin(drop_groups))
    return (df.groupBy("year", "agegroup", "custprofession")
              .agg(F.max("curdt").alias("max_curdt"), F.min("curdt").alias("min_curdt"),
                   F.avg("custage").alias("avg_custage"), F.mean("custage").alias("mean_age"),
                   F.count_distinct("custage").alias("distinct_cnt_age"))
              .where(F.col("avg_custage") > min_avg_age)
              .orderBy(F.col("year").desc(), F.col("agegroup").asc(),
                       F.col("custprofession").desc()))


def age_group_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Age statistics of deduplicated, cleansed, non-child customers per run
    year, age group and profession, for groups averaging over 35."""
    return age_report(enriched_customers(spark, data_dir, as_of), drop_groups=["Children"])


def profession_avg_age(enriched: DataFrame, min_avg_age: float = 49) -> DataFrame:
    return (enriched.groupBy("custprofession").agg(F.avg("custage").alias("avgage"))
                    .where(F.col("avgage") > min_avg_age).orderBy("custprofession"))


def profession_avg_age_over_49(spark: SparkSession, data_dir: str) -> DataFrame:
    return profession_avg_age(enriched_customers(spark, data_dir))


# -- profiling -------------------------------------------------------------

def customer_sample(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                    seed: int = 10) -> DataFrame:
    """Repeatable 20% Bernoulli sample of enriched customers (by id hash)."""
    return sample_by_key(enriched_customers(spark, data_dir), fraction, seed, ["id"])


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_stats(enriched_customers(spark, data_dir), ["id", "custage", "year"])


def age_self_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation(enriched_customers(spark, data_dir), "custage", "custage")


def age_self_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    return covariance(enriched_customers(spark, data_dir), "custage", "custage")


def frequent_profession_agegroup(spark: SparkSession, data_dir: str,
                                 support: float = 0.4) -> DataFrame:
    return frequent_items(enriched_customers(spark, data_dir),
                          ["custprofession", "agegroup"], support)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values, duplicates and range of each customer column."""
    return profile_columns(customer_rows(spark, data_dir))


def customer_age_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids whose extract lines disagree on age: lines, distinct ages,
    youngest and oldest age and files involved. Audits the keep-highest-age
    rule of the deduplication."""
    rows = parse_delimited(landing_table(spark, data_dir, "cust_lines"), CUSTOMER_SCHEMA, ",",
                           keep=("path",))
    return (rows.where(F.col("id").isNotNull()).groupBy("id")
                .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("custage").alias("ages"),
                     F.min("custage").alias("min_age"), F.max("custage").alias("max_age"),
                     F.count_distinct("path").alias("files"))
                .where(F.col("ages") > 1))


# -- reference SQL (DuckDB) ------------------------------------------------
# What the queries above return, stated in SQL over the landing tables. The
# run time is pinned to 2024-06-15 13:45:30.

PARSED_CUSTOMERS_SQL = """
SELECT TRY_CAST(NULLIF(f[1], '') AS INTEGER) AS id,
       NULLIF(f[2], '') AS custfname,
       NULLIF(f[3], '') AS custlname,
       TRY_CAST(NULLIF(f[4], '') AS SMALLINT) AS custage,
       NULLIF(f[5], '') AS custprofession
FROM (SELECT string_split(line, ',') AS f FROM cust_lines) AS s
WHERE len(f) = 5
  AND (f[1] = '' OR (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL))
  AND (f[4] = '' OR (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS SMALLINT) IS NOT NULL))
"""

MALFORMED_CUSTOMER_LINES_SQL = """
SELECT path, line_no, line FROM (SELECT *, string_split(line, ',') AS f FROM cust_lines) AS s
WHERE NOT (len(f) = 5
  AND (f[1] = '' OR (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL))
  AND (f[4] = '' OR (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS SMALLINT) IS NOT NULL)))
"""

UNTYPED_CUSTOMERS_SQL = """
SELECT NULLIF(f[1], '') AS _c0, NULLIF(f[2], '') AS _c1, NULLIF(f[3], '') AS _c2,
       NULLIF(f[4], '') AS _c3, NULLIF(f[5], '') AS _c4
FROM (SELECT string_split(line, ',') AS f FROM cust_lines) AS s
"""

DEDUP_BY_AGE_SQL = f"""
SELECT id, custfname, custlname, custage, custprofession FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY custage DESC NULLS LAST,
           custfname ASC NULLS FIRST, custlname ASC NULLS FIRST,
           custprofession ASC NULLS FIRST) AS rn
  FROM ({PARSED_CUSTOMERS_SQL}) AS p) AS r
WHERE rn = 1
"""

DEDUP_BY_ID_AGE_SQL = f"""
SELECT id, custfname, custlname, custage, custprofession FROM (
  SELECT *, row_number() OVER (PARTITION BY id, custage ORDER BY custfname ASC NULLS FIRST,
           custlname ASC NULLS FIRST, custprofession ASC NULLS FIRST) AS rn
  FROM ({PARSED_CUSTOMERS_SQL}) AS p) AS r
WHERE rn = 1
"""

CLEANSED_CUSTOMERS_SQL = f"""
SELECT id, custfname, coalesce(custlname, 'na') AS custlname, custage,
       CASE coalesce(custprofession, 'na') WHEN 'Therapist' THEN 'Physician'
            WHEN 'Musician' THEN 'Music Director' WHEN 'na' THEN 'prof not defined'
            ELSE custprofession END AS custprofession
FROM ({DEDUP_BY_AGE_SQL}) AS d
WHERE id IS NOT NULL
"""

_AUDIT_SQL = """
       'Retail' AS src,
       CAST(TIMESTAMP '2024-06-15 13:45:30' AS DATE) AS curdt,
       TIMESTAMP '2024-06-15 13:45:30' AS loadts,
       custlname || ' is a ' || custprofession AS nameprof,
       split_part(custlname || ' is a ' || custprofession, ' ', 1) AS custfname,
       strftime(DATE '2024-06-15', '%y/%m') AS curdtstr,
       CAST(year(DATE '2024-06-15') AS INTEGER) AS year,
       strftime(DATE '2024-06-15', '%Y/%m/%d') || ' 12:00:00' AS dtfmt"""

ENRICHED_CUSTOMERS_SQL = f"""
SELECT id, custprofession, age AS custage, {_AUDIT_SQL},
       CASE WHEN age < 13 THEN 'Children' WHEN age <= 18 THEN 'Teen' ELSE 'Adults' END AS agegroup
FROM (SELECT *, CAST(coalesce(custage, 0) AS INTEGER) AS age FROM ({CLEANSED_CUSTOMERS_SQL}) AS c) AS a
"""

ENRICHED_CUSTOMERS_INLINE_SQL = f"""
SELECT id, custprofession, age AS custage, {_AUDIT_SQL},
       CASE WHEN age > 18 THEN 'Adult' ELSE 'Child' END AS agegroup
FROM (SELECT id, custlname,
             CASE custprofession WHEN 'Therapist' THEN 'Physician'
                  WHEN 'Musician' THEN 'Music Director' WHEN 'na' THEN 'prof not defined'
                  ELSE custprofession END AS custprofession,
             CAST(coalesce(abs(CAST(custage AS INTEGER)), 0) AS INTEGER) AS age
      FROM ({DEDUP_BY_ID_AGE_SQL}) AS d) AS a
"""

_REPORT_SELECT = """
SELECT year, agegroup, custprofession, max(curdt) AS max_curdt, min(curdt) AS min_curdt,
       avg(custage) AS avg_custage, avg(custage) AS mean_age,
       count(DISTINCT custage) AS distinct_cnt_age"""

AGE_GROUP_REPORT_SQL = f"""{_REPORT_SELECT}
FROM ({ENRICHED_CUSTOMERS_SQL}) AS e
WHERE agegroup <> 'Children'
GROUP BY year, agegroup, custprofession
HAVING avg(custage) > 35
ORDER BY year DESC, agegroup ASC, custprofession DESC
"""

INLINE_REPORT_SQL = f"""{_REPORT_SELECT}
FROM ({ENRICHED_CUSTOMERS_INLINE_SQL}) AS e
WHERE agegroup = 'Adult'
GROUP BY year, agegroup, custprofession
HAVING avg(custage) > 35
"""

BAND_AGE_THREE_SQL = f"""
SELECT DISTINCT custage, CASE WHEN custage < 13 THEN 'Children' WHEN custage <= 18 THEN 'Teen'
                              WHEN custage IS NOT NULL THEN 'Adults' END AS agegroup
FROM ({PARSED_CUSTOMERS_SQL}) AS p
"""

BAND_AGE_TWO_SQL = f"""
SELECT DISTINCT custage, CASE WHEN custage > 18 THEN 'Adult'
                              WHEN custage IS NOT NULL THEN 'Child' END AS agegroup
FROM ({PARSED_CUSTOMERS_SQL}) AS p
"""

PROFESSION_AVG_AGE_OVER_49_SQL = f"""
SELECT custprofession, avg(custage) AS avgage FROM ({ENRICHED_CUSTOMERS_SQL}) AS e
GROUP BY custprofession HAVING avg(custage) > 49 ORDER BY custprofession
"""

AGE_SELF_CORRELATION_SQL = f"""
SELECT CASE WHEN count(custage) < 2 OR var_pop(custage) = 0 THEN NULL
            ELSE corr(custage, custage) END AS corr
FROM ({ENRICHED_CUSTOMERS_SQL}) AS e
"""

AGE_SELF_COVARIANCE_SQL = f"""
SELECT covar_samp(custage, custage) AS cov FROM ({ENRICHED_CUSTOMERS_SQL}) AS e
"""

MASKED_CUSTOMER_NAMES_SQL = f"""
SELECT id, md5(custfname) AS custfname, md5(custlname) AS custlname, custage, custprofession
FROM ({PARSED_CUSTOMERS_SQL}) AS p
"""

MASKED_CUSTOMER_NAMES_SHA2_SQL = f"""
SELECT id, sha256(custfname) AS custfname, sha256(custlname) AS custlname, custage, custprofession
FROM ({PARSED_CUSTOMERS_SQL}) AS p
"""


def profile_sql(source: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, text in columns:
        parts.append(f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
       count(DISTINCT {name}) AS distinct_count,
       count({name}) - count(DISTINCT {name}) AS duplicate_count,
       {text.format(f"min({name})")} AS min_value, {text.format(f"max({name})")} AS max_value
FROM ({source}) AS src""")
    return "\nUNION ALL".join(parts)


CUSTOMER_PROFILE_SQL = profile_sql(PARSED_CUSTOMERS_SQL, [
    ("id", "CAST({} AS VARCHAR)"), ("custfname", "{}"), ("custlname", "{}"),
    ("custage", "CAST({} AS VARCHAR)"), ("custprofession", "{}")])

CUSTOMER_UPSERT_BY_ID_SQL = f"SELECT * FROM ({DEDUP_BY_AGE_SQL}) AS d WHERE id IS NOT NULL"

CUSTOMER_AGE_CONFLICTS_SQL = """
SELECT id, count(*) AS lines, count(DISTINCT custage) AS ages, min(custage) AS min_age,
       max(custage) AS max_age, count(DISTINCT path) AS files
FROM (SELECT path, TRY_CAST(NULLIF(f[1], '') AS INTEGER) AS id,
             TRY_CAST(NULLIF(f[4], '') AS SMALLINT) AS custage
      FROM (SELECT path, string_split(line, ',') AS f FROM cust_lines) AS s
      WHERE len(f) = 5
        AND (f[1] = '' OR (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL))
        AND (f[4] = '' OR (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS SMALLINT) IS NOT NULL))
     ) AS p
WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT custage) > 1
"""
