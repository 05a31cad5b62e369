"""Customer and transaction ETL jobs that publish their results.

Outputs go under the session's output folder (see ``etlforge.session``) and
are replaced on every run, so a rerun after a failure leaves exactly the
outputs of one clean run. Catalog table names and the JDBC target come from
configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.operators.layout import keep
from etlforge.operators.masking import mask_md5, mask_sha2
from etlforge.operators.stats import correlation, covariance, frequent_items, sample_by_key, summary_stats
from etlforge.plans import customers as C
from etlforge.plans import transactions as T
from etlforge.plans.inputs import landing_table
from etlforge.session import output_root, run_as_of
from etlforge.sinks import (read_catalog_table, write_catalog_table, write_csv, write_json,
                            write_parquet)
from etlforge.sources import jdbc

TABLE_CONF = "spark.etlforge.table."
NAME_COLUMNS = ["custfname", "custlname"]


def table_name(spark: SparkSession, default: str) -> str:
    """The catalog table's name, which ``spark.etlforge.table.<default>`` can change."""
    return spark.conf.get(TABLE_CONF + default, None) or default


def output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """The folder given, or the job's own in the shared output folder."""
    return (out_dir or output_root(spark) + "/" + job).rstrip("/")


# -- quarantine ------------------------------------------------------------

def _with_quarantine(spark, lines: DataFrame, parse, malformed, out: str) -> DataFrame:
    write_parquet(parse(lines), out + "/clean")
    write_parquet(malformed(lines), out + "/quarantine")
    return spark.read.parquet(out + "/quarantine")


def quarantine_customer_lines(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Load customers, writing malformed lines (path, line number, text)
    beside the clean rows for inspection; returns the quarantined lines."""
    return _with_quarantine(spark, landing_table(spark, data_dir, "cust_lines"),
                            C.parse_customers, C.malformed_customer_lines,
                            output_folder(spark, out_dir, "customers"))


def quarantine_transaction_lines(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    return _with_quarantine(spark, landing_table(spark, data_dir, "txn_lines"),
                            T.parse_transactions, T.malformed_transaction_lines,
                            output_folder(spark, out_dir, "transactions"))


# -- masked and sampled exports --------------------------------------------

def masked_customer_names(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Parsed customers with both names replaced by their MD5 digests,
    written as headerless CSV."""
    masked = mask_md5(C.customer_rows(spark, data_dir), NAME_COLUMNS)
    write_csv(masked, output_folder(spark, out_dir, "customers/masked_names"))
    return masked


def masked_customer_names_sha2(spark: SparkSession, data_dir: str, bits: int = 256) -> DataFrame:
    return mask_sha2(C.customer_rows(spark, data_dir), NAME_COLUMNS, bits)


def customer_sample_export(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """The 20% analyst sample of enriched customers, written as headerless CSV."""
    sample = C.customer_sample(spark, data_dir)
    write_csv(sample, output_folder(spark, out_dir, "customers/sample"))
    return sample


# -- catalog and relational round trips ------------------------------------

def customers_by_profession_table(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Replace the catalog table of parsed customers partitioned by
    profession, then read the whole table back."""
    name = table_name(spark, "customers_by_profession")
    write_catalog_table(C.customer_rows(spark, data_dir), name,
                        path=output_folder(spark, out_dir, "tables/customers_by_profession"),
                        partition_by=["custprofession"])
    return read_catalog_table(spark, name)


def report_jdbc_roundtrip(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Replace the relational report table with the age report, read it back."""
    report = C.age_group_report(spark, data_dir, as_of)
    table = jdbc.table_name(spark, "age_group_report")
    jdbc.write_table(spark, report, table)
    return jdbc.read_table(spark, table).select(*report.columns)


# -- end-to-end jobs ---------------------------------------------------------

def write_profile(enriched: DataFrame, path: str) -> None:
    """Summary statistics, correlation and covariance of the age with itself,
    and frequent professions and age groups, as JSON lines."""
    write_json(summary_stats(enriched), path + "/summary")
    write_json(correlation(enriched, "custage", "custage"), path + "/correlation")
    write_json(covariance(enriched, "custage", "custage"), path + "/covariance")
    write_json(frequent_items(enriched, ["custprofession", "agegroup"], 0.4), path + "/frequent_items")


def customer_etl_modular(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         as_of=None) -> DataFrame:
    """The flagship customer ETL.

    Validates and parses customers and transactions (malformed lines
    dropped), deduplicates, cleanses, enriches and bands customers, and
    writes five outputs, each replaced on every run:

    * ``sample``: a repeatable 20% sample of enriched customers (CSV);
    * ``customer_txns``: parsed customer lines joined to deduplicated
      transactions (JSON lines). As published, the join uses the parsed,
      not deduplicated, customers, so a repeated customer line repeats its
      transactions;
    * the catalog table of parsed customers partitioned by profession;
    * ``masked_customers``: parsed customers with MD5-masked names (CSV);
    * the age report in the relational database.

    A profile of the enriched customers is written beside them (``profile``).
    Returns the age report.
    """
    as_of = run_as_of(spark, as_of)
    out = output_folder(spark, out_dir, "customer_etl_modular")
    customers = keep(C.parse_customers(landing_table(spark, data_dir, "cust_lines")))
    enriched = keep(C.enrich_customers(C.cleanse_customers(C.dedup_by_age(customers)), as_of))
    report = C.age_report(enriched, drop_groups=["Children"])
    try:
        write_profile(enriched, out + "/profile")
        write_csv(sample_by_key(enriched, 0.2, 10, ["id"]), out + "/sample")
        txns = T.dedup_by_date_amount(T.parse_transactions(landing_table(spark, data_dir,
                                                                         "txn_lines")))
        write_json(T.join_customers_txns(customers, txns), out + "/customer_txns")
        write_catalog_table(customers, table_name(spark, "customers_by_profession"),
                            path=out + "/customers_by_profession",
                            partition_by=["custprofession"])
        write_csv(mask_md5(customers, NAME_COLUMNS), out + "/masked_customers")
        jdbc.write_table(spark, report, jdbc.table_name(spark, "age_group_report"))
    finally:
        customers.unpersist()
        enriched.unpersist()
    # The published report, read back rather than recomputed from the inputs.
    published = jdbc.read_table(spark, jdbc.table_name(spark, "age_group_report"))
    return published.select(*report.columns).orderBy(
        F.col("year").desc(), F.col("agegroup").asc(), F.col("custprofession").desc())


def inline_report(enriched: DataFrame) -> DataFrame:
    return C.age_report(enriched, keep_groups=["Adult"])


def customer_etl_inline(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        as_of=None) -> DataFrame:
    """The variant ETL: (id, age) pair deduplication, nothing filled, signs
    stripped from ages, two age bands. Writes the enriched customers to a
    catalog table and the adults' report as JSON lines; returns the report."""
    as_of = run_as_of(spark, as_of)
    out = output_folder(spark, out_dir, "customer_etl_inline")
    enriched = C.enrich_customers_inline(
        C.dedup_by_id_age(C.parse_customers(landing_table(spark, data_dir, "cust_lines"))), as_of)
    name = table_name(spark, "enriched_customers_inline")
    write_catalog_table(enriched, name, path=out + "/enriched_customers")
    # The report is aggregated from the table just written, not from the inputs.
    report = inline_report(read_catalog_table(spark, name))
    write_json(report, out + "/report")
    return report
