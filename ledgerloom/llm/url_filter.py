"""Block and allow decisions for web addresses.

Domain rules decide first. The rest is held against a list of blocked addresses that may be far
larger than memory: a blocked Bloom filter of fixed size, broadcast to all tasks, lets most
addresses pass at once, and only its possible hits go through a hash join with the list itself,
which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.blocked_bloom import bloom_filter, possible_hits

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path in the form in which listed addresses are compared: without scheme, query,
    fragment, default port, leading www. and trailing slashes or .html."""
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    return F.concat(host, F.regexp_replace(url_path(url), r"(\.html?)?/*$", ""))


def domain_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null.

    `rules` is a short configured list of (`host/path`, verdict). A rule fits its host and all
    subdomains if the path starts with the rule's.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, _, rest = rule.partition("/")
        inside = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        fits.append(F.when(inside, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row of `pages`.

    `listed`: a column `url` of blocked addresses, in any form. The verdict is that of the rule
    that fits; else `block` if the list holds the address, else `allow`. An address that is null
    or has no :// has an empty host and path, fits no rule and is never listed. Repeated rows and
    addresses are judged alike, an empty list blocks nothing, and columns of `pages` named like
    an added one are replaced.
    """
    listed = (
        listed.select(canonical_url(F.col("url")).alias("_blocked")).filter("_blocked <> ''").distinct()
    )
    parsed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)), "_address": canonical_url(F.col(url))})
    ruled = parsed.withColumn("_rule", domain_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("_address", F.when(F.col("_rule").isNull() & (F.col("_address") != ""), F.col("_address")))
    tested = possible_hits(ruled, "_address", bloom_filter(listed, "_blocked"), "_maybe")
    hits = tested.filter("_maybe").join(listed.withColumn("_listed", F.lit(True)), F.col("_address") == F.col("_blocked"), "left").drop("_blocked")
    rest = tested.filter("not _maybe").withColumn("_listed", F.lit(None).cast("boolean"))
    found = F.when(F.coalesce("_listed", F.lit(False)), "block").otherwise("allow")
    return (
        hits.unionByName(rest)
        .withColumn("rule", F.col("_rule.rule"))
        .withColumn("verdict", F.coalesce("_rule.verdict", found))
        .drop("_rule", "_listed", "_maybe", "_address")
    )
