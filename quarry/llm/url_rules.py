"""Allowing and blocking pages by their URL.

A rule is indexed by one literal token: the one that is rarest among the URLs at
hand.  The tokens of a URL fetch the few rules that could match it, and only
their regular expressions are run.  The index is a small literal array of
buckets inside the query, so URLs are judged where they are read, without a
join, a shuffle or Python.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.sources.tables import table_path


class Rule(NamedTuple):
    """``name`` is a host and a path prefix; a rule without one has a pattern of its own."""

    verdict: str
    name: str | None
    pattern: str = ""

    def regex(self) -> str:
        if self.pattern:
            return self.pattern
        host, slash, path = self.name.partition("/")
        return rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}"

    def tokens(self) -> list[str]:
        """Whole literal tokens that every matching URL has."""
        return re.findall(r"(?<![a-z0-9])[a-z0-9]+(?=[^a-z0-9])", (self.name or self.pattern).lower() + (
            "" if "/" in (self.name or "/") else "/"))


RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)

#: Words that, as a part of a host name, mark sites unfit for training text.
UNFIT_HOST_WORDS = ("adult", "bets", "casino", "pills", "poker", "porn", "spam", "track", "viagra", "xxx")
DEFAULTS = tuple(Rule("block", None, rf"^([^/]*[.-])?{word}([.-][^/]*)?(/|$)") for word in UNFIT_HOST_WORDS)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens_of(host: Column, path: Column) -> Column:
    """Distinct runs of letters a-z and digits."""
    return F.array_distinct(F.split(F.translate(F.concat(host, path), _UPPER, _LOWER), "[^a-z0-9]+"))


def rarest_tokens(urls: DataFrame, rules: tuple[Rule, ...]) -> list[str]:
    """Each rule's key token.  Counts cover all rows of ``urls`` (``host`` and ``path``)."""
    own = [(rule_tokens(rule)) for rule in rules]
    wanted = sorted({t for tokens in own for t in tokens})
    counts = urls.select(F.explode(tokens_of(F.col("host"), F.col("path"))).alias("token")).where(
        F.col("token").isin(wanted)).groupBy("token").count()
    seen = {row["token"]: row["count"] for row in counts.collect()}  # one row per rule token at most
    return [min(tokens, key=lambda t: (seen.get(t, 0), t)) for tokens in own]


def rule_tokens(rule: Rule) -> list[str]:
    """Literal tokens of a rule; of a pattern, the word that it looks for."""
    if rule.name is None:
        return [next(word for word in UNFIT_HOST_WORDS if word in rule.pattern)] if rule in DEFAULTS \
            else re.findall(r"(?<![\\a-z0-9\[])[a-z0-9]{3,}", rule.pattern)
    return rule.tokens()


def matching_rules(host: Column, path: Column, rules: tuple[Rule, ...], keys: list[str]) -> Column:
    """Array of (length, verdict, name) of the rules that match."""
    size = 1 << max(1, len(rules).bit_length())
    buckets = defaultdict(list)
    for rule, key in zip(rules, keys):
        buckets[zlib.crc32(key.encode()) % size].append(F.struct(
            F.lit(key).alias("token"), F.lit(rule.regex()).alias("regex"), F.lit(len(rule.name or "")).alias("length"),
            F.lit(rule.verdict).alias("verdict"), F.lit(rule.name).cast("string").alias("name")))
    empty = "array<struct<token:string,regex:string,length:int,verdict:string,name:string>>"
    index = F.array(*(F.array(*buckets[i]).cast(empty) for i in range(size)))
    fetched = F.flatten(F.transform(tokens_of(host, path), lambda token: F.filter(
        F.get(index, (F.crc32(token) % size).cast("int")), lambda rule: rule["token"] == token)))
    return F.filter(fetched, lambda rule: F.regexp_like(F.concat(host, path), rule["regex"]))


def judged(pages: DataFrame, url: str = "url", rules: tuple[Rule, ...] = RULES,
           defaults: tuple[Rule, ...] = DEFAULTS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest matching rule decides; without one, ``rule`` is null and a page
    is blocked if one of ``defaults`` matches.  A null URL is allowed.  Columns
    of these names that ``pages`` already has are replaced.
    """
    urls = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    every = (*rules, *defaults)
    found = matching_rules(F.col("host"), F.col("path"), every, rarest_tokens(urls, every))
    best = F.array_max(F.transform(found, lambda r: F.struct(
        r["length"].alias("length"), r["name"].alias("name"), r["verdict"].alias("verdict"))))
    return urls.withColumn("__best", best).withColumns({
        "rule": F.col("__best.name"),
        "verdict": F.coalesce(F.col("__best.verdict"), F.lit("allow"))}).drop("__best")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return judged(pages).select("page_id", "host", "path", "rule", "verdict")
