"""Physical plans: native expressions only, pruned scans, map-side reduction."""

import re

import pytest

from etlforge.plans import customers as C
from etlforge.plans import payroll as P
from etlforge.plans import transactions as T
from etlforge.plans import videos as V


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [C.age_group_report, C.enriched_customers_inline, T.customer_txn_join,
        T.spend_by_profession_agegroup, T.monthly_spend_by_category, T.txn_profile,
        V.music_long_union_all, V.video_filter_counts, P.payroll_run, P.model_install_totals]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_job_plans(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_line_scan_reads_only_the_line(spark, data_root):
    df = C.parsed_customers(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in text


def test_aggregations_combine_map_side(spark, data_root):
    text = plan_of(T.customer_spend_totals(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in text and "partial_sum" in text


def test_spend_totals_sort_and_shuffle_only_their_columns(spark, data_root):
    orders = re.findall(r"windowspecdefinition\(.*", plan_of(T.customer_spend_totals(spark, f"{data_root}/sf0.001")))
    assert orders and not any("category" in order or "spendby" in order for order in orders)


def test_regional_report_does_not_repeat_customers_for_each_level(spark, data_root):
    regrouped = re.findall(r"hashpartitioning\(([^)]*spark_grouping_id[^)]*)", plan_of(T.regional_sales_report(spark, f"{data_root}/sf0.001")))
    assert regrouped and not any("custid" in keys for keys in regrouped)


def test_fixed_dimensions_are_broadcast(spark, data_root):
    assert "BroadcastHashJoin" in plan_of(P.installation_costing(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan_of(P.payroll_run(spark, f"{data_root}/sf0.001"))


def test_partitioned_table_prunes_partitions(spark, data_root):
    from pyspark.sql import functions as F
    from etlforge.plans.etl_jobs import customers_by_profession_table
    table = customers_by_profession_table(spark, f"{data_root}/sf0.001")
    teachers = table.where(F.col("custprofession") == "Teacher")
    text = plan_of(teachers)
    assert "PartitionFilters: [isnotnull(custprofession" in text
    parsed = C.parsed_customers(spark, f"{data_root}/sf0.001")
    assert teachers.count() == parsed.where(F.col("custprofession") == "Teacher").count() > 0
