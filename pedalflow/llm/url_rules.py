"""URL filtering against allow and block rules by hashed host and path expressions.

A rule names a host and the beginning of a path. It fits that host and all its subdomains. Each
distinct address is expanded into every "host suffix + path prefix" that a rule could have, the
expressions meet the rules in an equi-join on the first 32 bits of their digests, and full digests
confirm the match. The longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT_DIGITS = 8

DEFAULT_RULES = """
    VALUES ('org', '/', 'allow'),
           ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'),
           ('com', '/de/', 'block')
    AS rules(host, path, verdict)
"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, prefix_lengths: list[int]) -> Column:
    labels = F.split(host, r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    lengths = F.array(*[F.lit(n) for n in prefix_lengths]).cast("array<int>")
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_addresses(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule for each distinct (host, path) that any rule fits: host, path, rule, verdict.

    ``rules`` has host, path and verdict; rules with a null in any of them are left out. The longest
    host and path wins, then the longest host, then block over allow. Only the distinct lengths of
    rule paths are collected, at most as many as a URL has characters.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"])
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    digest = F.sha2(F.col("expression"), 256)
    listed = rules.withColumn("expression", F.concat("host", "path")).select(
        digest.alias("digest"),
        F.left(digest, F.lit(SHORT_DIGITS)).alias("short"),
        F.struct(
            F.length("expression").alias("length"),
            F.length("host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"),
            F.col("expression").alias("rule"),
            "verdict",
        ).alias("listed"),
    )
    expanded = (
        addresses.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), lengths)).alias("expression"))
        .select("host", "path", digest.alias("own_digest"))
        .withColumn("short", F.left("own_digest", F.lit(SHORT_DIGITS)))
    )
    hits = expanded.join(listed, "short").where(F.col("own_digest") == F.col("digest"))
    best = hits.groupBy("host", "path").agg(F.max("listed").alias("best"))
    return best.select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages``, replacing columns of these names.

    URLs that no rule fits, null ones included, have a null rule and the ``default`` verdict.
    """
    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    judged = parts.join(judge_addresses(parts, rules), ["host", "path"], "left")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the default rules on the URL of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, spark.sql(f"SELECT * FROM {DEFAULT_RULES}")).select(
        "page_id", "host", "path", "rule", "verdict"
    )
