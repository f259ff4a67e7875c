"""Allow and block rules for URLs, matched by a sort-merge range join.

A host read backwards, label by label, is a key under which it stands together
with all its subdomains. So a rule's host is an interval of keys, and intervals
are nested or apart. Sorted keys are swept once: where an interval begins or ends,
the stack of active rules changes; a URL takes the stack of the last change before
it and picks the longest rule that its path starts with.

The sweep runs in ranges of about equal size. Ties are broken by a hash, so URLs
of one host may fill many ranges, and each range starts with the stack at which
the one before it ended. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rsvpflow.session import materialize

#: Sorts after every character that a host can have.
LAST = "\U0010ffff"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host, path prefix and verdict of the standard rules.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

#: The standard rules over a table ``pages``, for comparison.
URL_RULES_SQL = r"""
WITH rules(host, path, verdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '^(?s:.*?)://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '^(?s:.*?)://[^/?#]*([^?#]*)', 1) AS path
  FROM pages),
fitting AS (
  SELECT page_id, r.host || r.path AS rule, r.verdict
  FROM parts p JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM parts LEFT JOIN fitting USING (page_id)
"""


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, ``?`` or ``#``, A to Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host from last to first, each followed by a character that sorts before all others."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\x01"), F.lit("\x01"))


def stack_changes(rules: DataFrame) -> DataFrame:
    """``key`` and the ``stack`` of rules that hold from there on, at both ends of each host's interval."""
    rule = F.struct(F.concat("host", "path").alias("rule"), "path", "verdict")
    hosts = (
        rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
        .groupBy("host").agg(F.collect_set(rule).alias("own"))
    )
    labels = F.split("host", r"\.")
    above = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)),
                                  lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    nested = hosts.select("host", above.alias("outer")).join(
        hosts.select(F.col("host").alias("outer"), "own"), "outer")
    key, inner = host_key(F.col("host")), F.col("outer") == F.col("host")
    stacks = nested.groupBy("host").agg(
        F.flatten(F.collect_list("own")).alias("inside"), F.flatten(F.collect_list(F.when(~inner, F.col("own")))).alias("outside"))
    return stacks.select(key.alias("key"), F.col("inside").alias("stack")).union(
        stacks.select(F.concat(key, F.lit(LAST)), "outside"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """The longest rule that fits each URL.

    A rule (``host``, ``path``, ``verdict``) fits its host and all subdomains if
    the URL's path starts with the rule's. One row per row of ``pages``: its id,
    ``host``, ``path``, ``rule`` (host and path joined, or null) and ``verdict``,
    which is ``default`` where no rule fits. A null URL, or one without ``://``,
    has an empty host and path. Of rules with the same text, block wins. Rules
    with a null part are ignored. A URL's cost grows with the rules of its own
    host and the hosts above it.
    """
    url = F.col(url_col).cast("string")
    urls = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    changes = stack_changes(rules).withColumn("change", F.lit(True))
    swept = urls.withColumn("tie", F.xxhash64("id", "path")).unionByName(
        changes.withColumn("tie", F.lit(-(2**63))), allowMissingColumns=True)
    swept = swept.repartitionByRange("key", F.col("change").asc_nulls_last(), "tie").withColumn("range", F.spark_partition_id())
    swept = materialize(swept, "url-rules")

    ended = swept.where("change").groupBy("range").agg(F.max_by("stack", "key").alias("last"))
    ranges = swept.groupBy("range").agg(F.count(F.lit(1)).alias("n")).join(ended, "range", "left")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(F.col("range"), F.last("last", ignorenulls=True).over(before).alias("carried"))

    so_far = Window.partitionBy("range").orderBy("key", F.col("change").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    active = swept.withColumn("stack", F.last("stack", ignorenulls=True).over(so_far)).where("change IS NULL")
    active = active.join(F.broadcast(carried), "range").withColumn("stack", F.coalesce("stack", "carried"))
    fitting = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(F.length(r["rule"]).alias("n"), r["verdict"].alias("verdict"), r["rule"].alias("rule"))))
    return active.withColumn("best", best).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def standard_rules(like: DataFrame) -> DataFrame:
    return like.sparkSession.createDataFrame(RULES, "host string, path string, verdict string")
