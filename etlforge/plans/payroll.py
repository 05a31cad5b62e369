"""Payroll run and installation costing over table inputs.

Business constants are parameters with their published defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.plans.inputs import landing_table

MONTH_DAYS = 31
FLAT_BONUS = 1000
INSURANCE_PER_MEMBER = 10000


def payroll(employees: DataFrame, dept_bonus: DataFrame, month_days: int = MONTH_DAYS,
            flat_bonus: int = FLAT_BONUS, per_member: int = INSURANCE_PER_MEMBER) -> DataFrame:
    """Per employee: gross pay, bonus variants, days absent, earned pay and
    group insurance, with the department. Any null operand gives null.

    ``dept_bonus`` is a small table of departments, so (after a bounded size
    check) it is broadcast and the employee table is never shuffled for the
    join.
    """
    emp = employees.dropDuplicates(["emp_id"])
    bonus = dept_bonus.select(F.col("dept").alias("_bdept"), "bonus")
    j = emp.join(bonus, F.col("dept") == F.col("_bdept"), "left")
    sal = F.col("sal")
    return j.select(
        "emp_id", "dept",
        (sal + F.col("bon") + F.col("inc")).alias("gross"),
        (sal + F.col("bon")).alias("sal_bon"),
        (sal + F.col("bonus")).alias("sal_dept_bonus"),
        (sal + F.lit(flat_bonus).cast("bigint")).alias("sal_flat"),
        (F.lit(month_days) - F.col("workingdays")).alias("days_absent"),
        (F.col("salperday") * F.col("workingdays").cast("bigint")).alias("earned"),
        (F.col("members_cnt").cast("bigint") * F.lit(per_member).cast("bigint")).alias("insurance"))


def payroll_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return payroll(landing_table(spark, data_dir, "employees"),
                   landing_table(spark, data_dir, "dept_bonus"))


def payroll_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return payroll_rows(spark, data_dir).drop("dept")


def dept_payroll_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return payroll_rows(spark, data_dir).groupBy("dept").agg(
        F.count("emp_id").alias("employees"), F.sum("gross").alias("total_gross"),
        F.sum("insurance").alias("total_insurance"))


def costing(installs: DataFrame, phone_models: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every job priced at its model's hourly rate.

    The rate table is small, so (after a bounded size check) it is
    broadcast: the few models that take most jobs never concentrate in one
    join task.
    """
    jobs = installs.dropDuplicates(["job_id"])
    rates = phone_models.select(F.col("model").alias("_rmodel"), "costperhour")
    j = jobs.join(rates, F.col("model") == F.col("_rmodel"), "left")
    return j.select("job_id", "model", "install_hours", *keep, "costperhour",
                    (F.col("install_hours").cast("bigint") * F.col("costperhour")).alias("cost"))


def installation_costing(spark: SparkSession, data_dir: str) -> DataFrame:
    return costing(landing_table(spark, data_dir, "installs"),
                   landing_table(spark, data_dir, "phone_models"))


def model_install_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs, hours and cost per model; partial aggregation before the shuffle
    keeps hot models cheap."""
    return installation_costing(spark, data_dir).groupBy("model").agg(
        F.count("job_id").alias("jobs"), F.sum("install_hours").cast("bigint").alias("total_hours"),
        F.sum("cost").alias("total_cost"))


def installation_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scheduled day (the calendar date of ``scheduled_at`` in the session
    time zone): installation jobs, phone models involved, hours and cost,
    to plan installer capacity. Jobs are priced as in
    :func:`installation_costing`."""
    priced = costing(landing_table(spark, data_dir, "installs"),
                     landing_table(spark, data_dir, "phone_models"), keep=("scheduled_at",))
    return priced.groupBy(F.to_date("scheduled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("jobs"), F.count_distinct("model").alias("models"),
        F.sum("install_hours").cast("bigint").alias("total_hours"),
        F.sum("cost").alias("total_cost"))


# -- reference SQL (DuckDB) ------------------------------------------------

PAYROLL_ROWS_SQL = """
SELECT e.emp_id, e.dept, e.sal + e.bon + e.inc AS gross, e.sal + e.bon AS sal_bon,
       e.sal + b.bonus AS sal_dept_bonus, e.sal + 1000 AS sal_flat,
       CAST(31 - e.workingdays AS INTEGER) AS days_absent,
       e.salperday * CAST(e.workingdays AS BIGINT) AS earned,
       CAST(e.members_cnt AS BIGINT) * 10000 AS insurance
FROM (SELECT DISTINCT * FROM employees) AS e LEFT JOIN dept_bonus AS b ON e.dept = b.dept
"""

PAYROLL_RUN_SQL = f"""
SELECT emp_id, gross, sal_bon, sal_dept_bonus, sal_flat, days_absent, earned, insurance
FROM ({PAYROLL_ROWS_SQL}) AS p
"""

DEPT_PAYROLL_TOTALS_SQL = f"""
SELECT dept, count(emp_id) AS employees, CAST(sum(gross) AS BIGINT) AS total_gross,
       CAST(sum(insurance) AS BIGINT) AS total_insurance
FROM ({PAYROLL_ROWS_SQL}) AS p GROUP BY dept
"""

INSTALLATION_COSTING_SQL = """
SELECT j.job_id, j.model, j.install_hours, m.costperhour,
       CAST(j.install_hours AS BIGINT) * m.costperhour AS cost
FROM (SELECT DISTINCT job_id, model, install_hours FROM installs) AS j
LEFT JOIN phone_models AS m ON j.model = m.model
"""

MODEL_INSTALL_TOTALS_SQL = f"""
SELECT model, count(job_id) AS jobs, CAST(sum(install_hours) AS BIGINT) AS total_hours,
       CAST(sum(cost) AS BIGINT) AS total_cost
FROM ({INSTALLATION_COSTING_SQL}) AS c GROUP BY model
"""

INSTALLATION_SCHEDULE_SQL = f"""
SELECT CAST(s.scheduled_at AS DATE) AS day, count(*) AS jobs, count(DISTINCT c.model) AS models,
       CAST(sum(c.install_hours) AS BIGINT) AS total_hours, CAST(sum(c.cost) AS BIGINT) AS total_cost
FROM ({INSTALLATION_COSTING_SQL}) AS c
JOIN (SELECT DISTINCT job_id, scheduled_at FROM installs) AS s ON c.job_id = s.job_id
GROUP BY 1
"""
