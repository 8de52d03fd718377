"""Allow and block rules for URLs, matched by equi-joins alone.

A rule names a host and a path; it holds for that host, its subdomains and
every path that starts with the rule's. Each distinct URL is expanded into
expressions: all suffixes of its host, each with all directories its path lies
in. Expressions meet the rules on the first 32 bits of their SHA-256 digests;
the full digest and the rule's whole path then confirm a match, and the longest
rule decides. Built-in functions do all of the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read

# Host, path and verdict of each rule of the page filter.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, labels_most: int, steps_most: int) -> Column:
    """Every host suffix with every directory of the path, as ``host/dir/``, as long as rules may have them."""
    labels, steps = F.split(host, r"\."), F.split(path, "/", steps_most + 1)
    hosts = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - labels_most + 1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.when(F.size(steps) > 1, F.sequence(F.lit(1), F.size(steps) - 1)).otherwise(F.array().cast("array<int>"))
    paths = F.transform(folders, lambda i: F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/")))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, *, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """(key, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has host, path (starting with ``/``) and verdict. A null URL or
    one without ``://`` has an empty host and path and, like every URL that no rule fits, a
    null rule and the default verdict. Of equal rules that disagree, ``block``
    wins. Repeated keys and URLs keep their rows; no rules: all default.
    """
    known = rules.select(
        F.concat(F.translate("host", UPPER, LOWER), "path").alias("rule"),
        F.col("host").alias("rule_host"),
        F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
        F.sha2(F.concat(F.translate("host", UPPER, LOWER), F.regexp_extract("path", r"^(.*/)", 1)), 256).alias("rule_digest"),
    ).withColumn("prefix", F.substring("rule_digest", 1, 8))
    parts = known.select(F.size(F.split("rule_host", r"\.")).alias("labels"), (F.size(F.split("rule_path", "/")) - 1).alias("steps"))
    most = parts.agg(F.coalesce(F.max("labels"), F.lit(1)), F.coalesce(F.max("steps"), F.lit(1))).first()
    rows = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    places = rows.select("host", "path").distinct()
    spread = places.select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), *most)).alias("expression"))
    hashed = spread.withColumn("digest", F.sha2("expression", 256)).withColumn("prefix", F.substring("digest", 1, 8))
    fits = (F.col("digest") == F.col("rule_digest")) & F.expr("startswith(path, rule_path)")
    matches = hashed.join(known, "prefix").filter(fits)
    rank = F.struct(F.length("rule").alias("n"), (F.col("rule_verdict") == "block").alias("b"), "rule", "rule_verdict")
    best = matches.groupBy("host", "path").agg(F.max(rank).alias("best"))
    return rows.join(best, ["host", "path"], "left").select(
        key, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by the page filter's rules."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, folder, "pages"), rules)
