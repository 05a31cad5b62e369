"""Each job against the reference SQL stated beside it, on the smallest data
set and on the odd copy (nulls, repeated rows and keys)."""

import os

import duckdb
import pytest

from helpers import same_rows
from etlforge.plans import customer_value as CV
from etlforge.plans import customers as C
from etlforge.plans import etl_jobs as E
from etlforge.plans import history as H
from etlforge.plans import merges as M
from etlforge.plans import payroll as P
from etlforge.plans import products as PR
from etlforge.plans import quotes as Q
from etlforge.plans import returns as R
from etlforge.plans import transactions as T
from etlforge.plans import videos as V
from etlforge.plans import visits as W
from etlforge.streaming import jobs as S

TABLES = ["cust_lines", "txn_lines", "video_lines", "quote_lines", "visit_docs", "employees",
          "dept_bonus", "phone_models", "installs", "return_lines"]


def archived_rows(spark, data_dir):
    return H.txn_monthly_archive(spark, data_dir).drop("file_count")


CASES = [
    (archived_rows, H.TXN_ARCHIVE_ROWS_SQL),
    (C.age_group_report, C.AGE_GROUP_REPORT_SQL),
    (C.parsed_customers, C.PARSED_CUSTOMERS_SQL),
    (C.customers_untyped, C.UNTYPED_CUSTOMERS_SQL),
    (C.dedup_customers_by_age, C.DEDUP_BY_AGE_SQL),
    (C.dedup_customers_by_id_age, C.DEDUP_BY_ID_AGE_SQL),
    (C.cleansed_customers, C.CLEANSED_CUSTOMERS_SQL),
    (C.enriched_customers, C.ENRICHED_CUSTOMERS_SQL),
    (C.enriched_customers_inline, C.ENRICHED_CUSTOMERS_INLINE_SQL),
    (C.band_age_three_table, C.BAND_AGE_THREE_SQL),
    (C.band_age_two_table, C.BAND_AGE_TWO_SQL),
    (C.profession_avg_age_over_49, C.PROFESSION_AVG_AGE_OVER_49_SQL),
    (C.age_self_correlation, C.AGE_SELF_CORRELATION_SQL),
    (C.age_self_covariance, C.AGE_SELF_COVARIANCE_SQL),
    (C.customer_profile, C.CUSTOMER_PROFILE_SQL),
    (C.customer_age_conflicts, C.CUSTOMER_AGE_CONFLICTS_SQL),
    (T.txn_corrections, T.TXN_CORRECTIONS_SQL),
    (T.txn_drop_reconciliation, T.TXN_DROP_RECONCILIATION_SQL),
    (E.customer_etl_modular, C.AGE_GROUP_REPORT_SQL),
    (E.customer_etl_inline, C.INLINE_REPORT_SQL),
    (E.quarantine_customer_lines, C.MALFORMED_CUSTOMER_LINES_SQL),
    (E.quarantine_transaction_lines, T.MALFORMED_TRANSACTION_LINES_SQL),
    (E.masked_customer_names, C.MASKED_CUSTOMER_NAMES_SQL),
    (E.masked_customer_names_sha2, C.MASKED_CUSTOMER_NAMES_SHA2_SQL),
    (E.customers_by_profession_table, C.PARSED_CUSTOMERS_SQL),
    (E.report_jdbc_roundtrip, C.AGE_GROUP_REPORT_SQL),
    (S.txn_stream_dedup, T.TXN_STREAM_DEDUP_SQL),
    (S.txn_stream_daily_sales, T.TXN_STREAM_DAILY_SALES_SQL),
    (S.txn_stream_spend_by_state, T.TXN_STREAM_SPEND_BY_STATE_SQL),
    (S.refund_control_stream, R.REFUND_CONTROL_SQL),
    (M.txn_upsert_by_id, T.TXN_UPSERT_BY_ID_SQL),
    (M.customer_upsert_by_id, C.CUSTOMER_UPSERT_BY_ID_SQL),
    (T.parsed_transactions, T.PARSED_TRANSACTIONS_SQL),
    (T.txn_glob_scan, T.TXN_GLOB_SCAN_SQL),
    (T.txn_multi_path_scan, T.TXN_MULTI_PATH_SCAN_SQL),
    (T.dedup_txns_by_date_amount, T.DEDUP_TXNS_SQL),
    (T.dedup_txns_by_date_amount_id, T.DEDUP_TXNS_BY_DATE_AMOUNT_ID_SQL),
    (T.customer_txn_join, T.CUSTOMER_TXN_JOIN_SQL),
    (T.txn_serial_numbers, T.TXN_SERIAL_NUMBERS_SQL),
    (T.txn_customer_lookup, T.TXN_CUSTOMER_LOOKUP_SQL),
    (T.orphan_transactions, T.ORPHAN_TRANSACTIONS_SQL),
    (T.amount_range_filter, T.AMOUNT_RANGE_FILTER_SQL),
    (T.txn_profile, T.TXN_PROFILE_SQL),
    (T.customer_spend_totals, T.CUSTOMER_SPEND_TOTALS_SQL),
    (T.top_customers_by_spend, T.TOP_CUSTOMERS_BY_SPEND_SQL),
    (T.spend_by_profession_agegroup, T.SPEND_BY_PROFESSION_AGEGROUP_SQL),
    (T.monthly_spend_by_category, T.MONTHLY_SPEND_BY_CATEGORY_SQL),
    (T.txn_lateness_profile, T.TXN_LATENESS_PROFILE_SQL),
    (V.parse_video_rows, V.VIDEO_ROWS_SQL),
    (V.music_videos, V.MUSIC_VIDEOS_SQL),
    (V.long_videos, V.LONG_VIDEOS_SQL),
    (V.music_long_union_all, V.MUSIC_LONG_UNION_ALL_SQL),
    (V.music_long_distinct, V.MUSIC_LONG_DISTINCT_SQL),
    (V.music_long_max_duration, V.MUSIC_LONG_MAX_DURATION_SQL),
    (V.music_long_codecs_upper, V.MUSIC_LONG_CODECS_UPPER_SQL),
    (V.comedy_duration_stats, V.COMEDY_DURATION_STATS_SQL),
    (V.distinct_video_categories, V.DISTINCT_VIDEO_CATEGORIES_SQL),
    (V.videos_by_duration_top200, V.VIDEOS_BY_DURATION_TOP200_SQL),
    (V.codec_count_min_duration, V.CODEC_COUNT_MIN_DURATION_SQL),
    (V.category_tokens, V.CATEGORY_TOKENS_SQL),
    (V.masked_category_export, V.MASKED_CATEGORY_EXPORT_SQL),
    (V.video_filter_counts, V.VIDEO_FILTER_COUNTS_SQL),
    (V.video_catalog_report, V.VIDEO_CATALOG_REPORT_SQL),
    (V.video_resolutions, V.VIDEO_RESOLUTIONS_SQL),
    (P.payroll_run, P.PAYROLL_RUN_SQL),
    (P.dept_payroll_totals, P.DEPT_PAYROLL_TOTALS_SQL),
    (P.installation_costing, P.INSTALLATION_COSTING_SQL),
    (P.model_install_totals, P.MODEL_INSTALL_TOTALS_SQL),
    (P.installation_schedule, P.INSTALLATION_SCHEDULE_SQL),
    (Q.quote_load_profile, Q.QUOTE_LOAD_PROFILE_SQL),
    (Q.quote_price_by_exchange, Q.QUOTE_PRICE_BY_EXCHANGE_SQL),
    (Q.quote_daily_prices, Q.QUOTE_DAILY_PRICES_SQL),
    (W.visit_json_load, W.VISIT_JSON_LOAD_SQL),
    (W.first_page_visit, W.FIRST_PAGE_VISIT_SQL),
    (W.visit_records_merged_schema, W.VISIT_RECORDS_MERGED_SCHEMA_SQL),
    (W.visit_page_transitions, W.VISIT_PAGE_TRANSITIONS_SQL),
    (Q.stock_daily_bars, Q.STOCK_DAILY_BARS_SQL),
    (R.returns_evolving_schema, R.RETURNS_EVOLVING_SCHEMA_SQL),
    (R.product_returns_report, R.PRODUCT_RETURNS_REPORT_SQL),
    (T.regional_sales_report, T.REGIONAL_SALES_REPORT_SQL),
    (CV.customer_statement, CV.CUSTOMER_STATEMENT_SQL),
    (CV.customer_rfm_scores, CV.CUSTOMER_RFM_SCORES_SQL),
    (CV.customer_cohort_retention, CV.CUSTOMER_COHORT_RETENTION_SQL),
    (CV.customer_overview, CV.CUSTOMER_OVERVIEW_SQL),
    (PR.product_affinity, PR.PRODUCT_AFFINITY_SQL),
    (H.txn_history_table, H.TXN_HISTORY_TABLE_SQL),
    (H.monthly_sales_restatement, H.MONTHLY_SALES_RESTATEMENT_SQL),
]

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for ds in DATASETS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/{ds}/{t}.parquet'")
        cons[ds] = con
    return cons


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, data_root, dataset, job, sql):
    data_dir = f"{data_root}/{dataset}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {dataset} data")
    got = job(spark, data_dir).collect()
    want = duck[dataset].execute(sql).fetchall()
    assert same_rows(got, want), f"{len(got)} rows vs {len(want)} expected"
