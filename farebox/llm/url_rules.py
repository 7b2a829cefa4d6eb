"""Block and allow rules for urls, carried over to aliases of blocked pages.

A page's html can say that its url stands for another one, by a canonical link
or a refresh redirect. Urls joined by such edges are one page under several
names. Rules decide first. A url without a rule is blocked if any alias is
blocked by a rule, so a blocked page can't return under another name. A url
that a rule allows stays allowed, whatever its aliases are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.blocks import staged
from farebox.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _name(url: Column) -> Column:
    """A url without scheme and fragment; null if it has no host."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    return F.when(url_host(url) != "", F.concat(F.lit("://"), url_host(url), url_path(url), query))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null.

    A rule is a host and the start of a path, such as ``example.org/docs/``;
    it fits its host and all subdomains. ``rules`` is a policy list that fits
    into a query plan, hundreds of entries.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(found)
    return found


def alias_edges(pages: DataFrame) -> DataFrame:
    """(url, alias): canonical links and refresh redirects in ``html``; targets may be relative to the host."""
    found = pages.where(F.col("html").rlike("(?i)canonical|http-equiv")).select(
        "url", F.explode(F.concat(F.regexp_extract_all("html", F.lit(_LINK), 1), F.regexp_extract_all("html", F.lit(_REFRESH), 1))).alias("target")
    )
    absolute = (
        F.when(F.col("target").contains("://"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target"))
        .when(F.col("target").startswith("/"), F.concat(F.lit("http://"), url_host(F.col("url")), "target"))
        .otherwise(F.concat(F.lit("http://"), url_host(F.col("url")), F.regexp_replace(url_path(F.col("url")), "[^/]*$", ""), "target"))
    )
    return found.select("url", absolute.alias("alias"))


def judge_urls(pages: DataFrame, rules: dict[str, str], edges: DataFrame | None = None) -> DataFrame:
    """The verdict on each page's url: page_id, host, path, rule (null if none fits), verdict (``allow`` or ``block``).

    ``edges`` (url, alias) adds redirects known from elsewhere, such as a
    crawler's log. One row per row of ``pages``, whose columns besides
    page_id, url and html are ignored. A null url or one without ``://`` has
    an empty host and path, fits no rule and has no alias: it is allowed.
    """
    links = alias_edges(pages.select("url", "html"))
    links = links if edges is None else links.unionByName(edges.select("url", "alias"))
    joined = connected_components(staged(links.select(_name(F.col("url")).alias("a"), _name(F.col("alias")).alias("b")).where("a != b"), "aliases"))
    ruled = matching_rule(url_host(F.col("node")), url_path(F.col("node")), rules)
    blocked = joined.where(ruled["verdict"] == "block").select("component").distinct()
    tainted = joined.join(blocked, "component").select(F.col("node").alias("name"), F.lit("block").alias("inherited"))

    judged = pages.select("page_id", _name(F.col("url")).alias("name"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).join(tainted, "name", "left")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict"))
