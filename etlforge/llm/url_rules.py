"""URL filter: rules for hosts and paths, found through hashed expressions.

Every URL is expanded into expressions: each suffix of its host with each
leading folder of its path. The expressions meet the rules in an equi-join on
short hash prefixes; then the full digest and the rule's path are compared,
and of the rules that fit the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.llm.corpus import read_table

# Verdict, host, start of the path.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
NO_RULE = "allow"
PREFIX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://``: the host in lower case, and the
    path without query and fragment. Both empty for null and without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Rules as a table (verdict, host, path)."""
    rows = F.array(*(F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules))
    return spark.range(1).select(F.inline(rows))


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, "^(.*/)?", 0)


def judge(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = NO_RULE) -> DataFrame:
    """The columns of ``urls`` with ``host``, ``path``, ``rule`` (host and path of
    the rule that decides, else null) and ``verdict``.

    A rule fits its host and all subdomains if the path starts with the
    rule's. The longest rule wins; between equally long ones that with the
    longer host, then `block`. Rows may repeat. Rows travel with their
    expressions, so select the columns you need before.
    Columns of ``urls`` that have the names of the four new ones are replaced.
    """
    rules = rules.dropna(subset=["host", "path"])
    depth = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    labels, folders = (depth[0] or 0), (depth[1] or 0)
    host, path = host_and_path(F.col(url_col))
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    rows = urls.select(F.struct(*kept).alias("row"), host.alias("host"), path.alias("path"),
                       F.monotonically_increasing_id().alias("number"))
    parts, steps = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.greatest(F.size(parts) - labels, F.lit(0)), F.size(parts) - 1),
                        lambda i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "."))
    paths = F.transform(F.sequence(F.lit(0), F.least(F.size(steps) - 1, F.lit(folders))),
                        lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/"))))
    expressions = rows.select("*", F.explode(hosts).alias("suffix")).select("*", F.explode(paths).alias("start"))
    digest = F.sha2(F.concat_ws("\n", "suffix", "start"), 256)
    hashed = expressions.withColumn("digest", digest).withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    known = rules.select(F.sha2(F.concat_ws("\n", "host", _folder(F.col("path"))), 256).alias("rule_digest"),
                         F.col("path").alias("rule_path"), F.concat("host", "path").alias("rule"),
                         F.length("host").alias("host_length"), F.col("verdict").alias("rule_verdict"))
    known = known.withColumn("rule_short", F.substring("rule_digest", 1, PREFIX_DIGITS))
    met = hashed.join(known, F.col("short") == F.col("rule_short"), "left")
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path")
    best = F.max(F.when(fits, F.struct(F.length("rule").alias("length"), "host_length",
                                       (F.col("rule_verdict") == "block").alias("blocks"), "rule", "rule_verdict")))
    judged = met.groupBy("number").agg(F.first("row").alias("row"), F.first("host").alias("host"),
                                       F.first("path").alias("path"), best.alias("best"))
    return judged.select("row.*", "host", "path", "best.rule",
                         F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge(read_table(spark, data_dir, "pages").select("page_id", "url"), rule_table(spark))
