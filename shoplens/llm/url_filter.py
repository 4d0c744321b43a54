"""URL filter: pattern rules indexed by their rarest literal token.

A rule is a host, then the start of a path, e.g. ``example.com/en/``; ``*``
stands for any run of characters.  It fits the host and all its subdomains.
Every rule is filed under one of its literal tokens, the one that the fewest
rules share.  A URL's own tokens fetch the rules filed under them, and only
those run their regular expression.  The work is one projection over the
table: no shuffle, no Python, and a common host costs no more than a rare one.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import corpus_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
INDEX_TYPE = "array<array<struct<token:string,regex:string,length:int,priority:int,rule:string,verdict:string>>>"


@dataclass(frozen=True)
class UrlRule:
    pattern: str
    verdict: str


LANGUAGE_SITE_RULES = (
    UrlRule("com/", "allow"),
    UrlRule("example.com/en/", "block"),
    UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"),
    UrlRule("net/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as for the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def literal_tokens(pattern: str) -> list[str]:
    """Letter-and-digit runs that stand whole in every URL the pattern fits.

    A run beside ``*``, or at the very end of the path, may go on in the URL.
    """
    host, slash, path = pattern.partition("/")
    text = f".{host}/{path}" if slash else f".{host}/"
    return re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", text)


def rule_regex(pattern: str) -> str:
    host, slash, path = pattern.partition("/")
    quote = lambda s: ".*".join(re.escape(x) for x in s.split("*"))
    return rf"(?s)\A(?:[^/]*\.)?{quote(host)}(?=/|\z){quote(slash + path)}"


def rule_index(rules: Sequence[UrlRule]) -> list[list[dict]]:
    """Rules in buckets by the hash of their rarest token; those without one come in an extra last bucket."""
    shared = Counter(t for r in rules for t in set(literal_tokens(r.pattern)))
    buckets: list[list[dict]] = [[] for _ in range(max(1, len(rules)) + 1)]
    for i, rule in enumerate(rules):
        token = min(literal_tokens(rule.pattern), key=lambda t: (shared[t], -len(t), t), default=None)
        home = -1 if token is None else zlib.crc32(token.encode()) % (len(buckets) - 1)
        buckets[home].append({"token": token, "regex": rule_regex(rule.pattern), "length": len(rule.pattern),
                              "priority": -i, "rule": rule.pattern, "verdict": rule.verdict})
    return buckets


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id",
               url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row for each row of pages: id, url, host, path, the longest rule that fits, and its verdict.

    Equally long rules: the one listed first.  Where none fits (as for null,
    empty or malformed URLs), rule is null and verdict is ``default``.
    Repeated rows stay; other columns are left out, whatever their names.
    """
    buckets = rule_index(rules)
    parts = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                         url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    index = F.from_json(F.lit(json.dumps(buckets)), INDEX_TYPE)
    address = F.concat("host", "path")
    tokens = F.array_distinct(F.split(address, "[^A-Za-z0-9]+"))
    filed = F.flatten(F.transform(tokens, lambda t: F.filter(
        F.get(index, (F.crc32(t) % (len(buckets) - 1)).cast("int")), lambda r: r["token"] == t)))
    candidates = F.concat(filed, F.get(index, F.lit(len(buckets) - 1)))
    fitting = F.filter(candidates, lambda r: F.regexp_like(address, r["regex"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(
        r["length"], r["priority"], r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    judged = parts.withColumn("best", best)
    return judged.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "host", "path",
                         F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    judged = judge_urls(corpus_table(spark, tables_dir, "pages"), LANGUAGE_SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")
