"""URL filters: host and path rules, carried on to the aliases of blocked pages.

A page that redirects to another, or that names another as its canonical
address, is an alias of it. Aliases form connected components. A page without
a rule of its own is blocked when any page of its component is blocked by
rule; a page that a rule allows stays allowed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.components import connected_components
from panelspark.llm.storage import saved

# (verdict, host and path prefix)
DEFAULT_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _CAPITALS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=DEFAULT_RULES) -> Column:
    """The longest rule that fits as a struct (verdict, rule), or NULL.

    A rule fits its host and all subdomains, on paths that start with its path.
    """
    fits = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        here = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fits = F.when(here, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(fits)
    return fits


def alias_targets(html: Column) -> Column:
    """Addresses that a page names as canonical or redirects to by a refresh tag."""
    tags = F.regexp_extract_all(html, F.lit(r"(?is)(<(?:link|meta)\b[^>]*>)"), 1)
    canonical = F.transform(
        F.filter(tags, lambda t: t.rlike(r"(?is)\brel\s*=\s*[\"']?canonical\b")),
        lambda t: F.regexp_extract(t, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
    )
    refresh = F.transform(
        F.filter(tags, lambda t: t.rlike(r"(?is)\bhttp-equiv\s*=\s*[\"']?refresh\b")),
        lambda t: F.regexp_extract(t, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1),
    )
    found = F.filter(F.concat(canonical, refresh), lambda u: u.contains("://"))
    return F.coalesce(found, F.array().cast("array<string>"))


def address(url: Column) -> Column:
    """A url as a node of the alias graph: scheme, ``#`` part and the capitals of its host make no difference."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(url.contains("://"), F.concat(url_host(url), url_path(url), query))


def judge_pages(pages: DataFrame, rules=DEFAULT_RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Columns page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url, html).

    ``redirects`` (columns source and target, both urls) adds edges from a
    crawl log. A NULL url, or one without ``://``, has no rule and no aliases
    and is allowed. Repeated rows are judged one by one.
    """
    judged = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        address(F.col("url")).alias("_node"),
    ).withColumn("_fit", matching_rule(F.col("host"), F.col("path"), rules))
    links = pages.select(F.col("url").alias("source"), F.explode(alias_targets(F.col("html"))).alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    members = connected_components(links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b")))
    members = saved(members, "aliases")
    # An address is judged by its own text, so targets that were never crawled count as well.
    host, path = F.regexp_extract("node", "(?s)^([^/?]*)", 1), F.regexp_extract("node", r"(?s)^[^/?]*([^?]*)", 1)
    blocked = members.where(matching_rule(host, path, rules)["verdict"] == "block").select("component").distinct()
    tainted = members.join(blocked, "component").select(F.col("node").alias("_node"), F.lit(True).alias("_alias_blocked"))
    return judged.join(tainted, "_node", "left").select(
        "page_id",
        "host",
        "path",
        F.col("_fit.rule").alias("rule"),
        F.coalesce("_fit.verdict", F.when(F.col("_alias_blocked"), "block"), F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page, by the default rules and the aliases that the pages name."""
    return judge_pages(spark.read.parquet(os.path.join(data_dir, "pages.parquet")))
