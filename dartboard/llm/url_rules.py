"""Allow and block rules for URLs that also hold for a page's aliases.

A redirect or a canonical link says that two addresses show the same page.
The addresses joined by such links are one component, and a block decision for
one of them holds for all, except where a rule names an address itself.
"""

from __future__ import annotations

import html
import re
from urllib.parse import urljoin, urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dartboard.llm.components import connected_components
from dartboard.llm.tables import ascii_lower, staged

_ATTRIBUTE = r"""(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
_CANONICAL = r"(?i)<link\b[^<>]*\brel\s*=\s*[\"']?canonical\b[^<>]*>"
_REFRESH = r"(?i)<meta\b[^<>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^<>]*>"
_BASE = r"(?i)<base\b[^<>]*\bhref\b[^<>]*>"
#: What a redirect's content holds: seconds, then the address, in quotes or not.
_REDIRECT = re.compile(r"""\s*[0-9.]+\s*[;,\s]\s*(?:url\s*=\s*)?(?:"([^"]*)|'([^']*)|(.*))""", re.IGNORECASE | re.DOTALL)
#: Query parameters that don't change what an address shows.
_TRACKING = r"(?<=[?&])(?:utm_[a-z]+|fbclid|gclid|ref)=[^&#]*&?"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rules(urls: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``urls`` (host, path) with ``rule``, the longest rule that fits, and its ``ruled`` verdict; null if none does.

    ``rules`` maps a host and path, such as ``example.com/en/``, to ``allow``
    or ``block``.  A rule fits its host and all subdomains where the path
    starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for name in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = name.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        rule = F.when(fits, F.lit(name)).otherwise(rule)
        verdict = F.when(fits, F.lit(rules[name])).otherwise(verdict)
    return urls.withColumns({"rule": rule, "ruled": verdict})


def same_page(url: Column) -> Column:
    """One form for the addresses of a page: without scheme, fragment, tracking parameters and last slash."""
    bare = F.regexp_replace(F.regexp_replace(url, "(?s)#.*$", ""), _TRACKING, "")
    bare = F.regexp_replace(bare, "[?&]$", "")
    rest = F.regexp_extract(bare, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.concat(host_of(url), F.regexp_replace(rest, "/$", ""))


def _values(tag: str, attribute: str) -> Column:
    """The values of ``attribute`` in all tags of the html that ``tag`` matches."""
    tags = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(tag), F.lit(0))
    pattern = rf"(?i)\b{attribute}\s*=\s*{_ATTRIBUTE}"
    return F.transform(tags, lambda t: F.concat(*(F.regexp_extract(t, pattern, i) for i in (1, 2, 3))))


def resolve(page: str, base: str | None, target: str, redirect: bool) -> str | None:
    """The full address that a link's attribute names in the html of ``page``; None if it names none.

    ``base`` is the address that the html states for its relative links, if any.
    """
    target = html.unescape(target)
    if redirect:
        found = _REDIRECT.match(target)
        target = next(filter(None, found.groups()), "") if found else ""
    target = target.strip()
    if not target:
        return None
    try:
        if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*://", target):
            target = urljoin(urljoin(page, html.unescape(base or "").strip()), target)
        return target if urlsplit(target).netloc else None
    except ValueError:  # no valid address
        return None


def alias_links(pages: DataFrame) -> DataFrame:
    """``url, target`` for each canonical link and each redirect in the pages' html.

    Relative targets are resolved as browsers do.
    """

    @F.pandas_udf("string")
    def resolved(page: pd.Series, base: pd.Series, target: pd.Series, redirect: pd.Series) -> pd.Series:
        return pd.Series([resolve(*link) for link in zip(page, base, target, redirect)], dtype=object)

    def found(tag: str, attribute: str, redirect: bool) -> Column:
        return F.transform(_values(tag, attribute), lambda v: F.struct(v.alias("target"), F.lit(redirect).alias("redirect")))

    both = F.concat(found(_CANONICAL, "href", False), found(_REFRESH, "content", True))
    links = pages.filter(F.col("url").contains("://")).select("url", "html", F.explode(both).alias("link"))
    target = resolved("url", F.get(_values(_BASE, "href"), F.lit(0)), "link.target", "link.redirect")
    return links.select("url", target.alias("target")).filter("target is not null")


def judge_pages(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (page_id, url, html).

    The page's own rule decides, allow or block.  Without one, the page is
    blocked if a rule blocks any address of its component, else allowed.
    Null URLs and those without ``://`` have an empty host and path, no rule
    and no aliases, and are allowed.
    """
    own = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    own = match_rules(own, rules).withColumn("node", F.when(F.col("host") != "", same_page(F.col("url"))))
    own = staged(own.drop("url"), "ruled_pages")
    links = staged(alias_links(pages), "alias_links")
    linked = match_rules(links.select(F.col("target").alias("url"), host_of(F.col("target")).alias("host"), path_of(F.col("target")).alias("path")), rules)
    groups = connected_components(links.select(same_page(F.col("url")).alias("a"), same_page(F.col("target")).alias("b")))
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component")).distinct()
    blocked = own.select("node", "ruled").unionByName(linked.select(same_page(F.col("url")).alias("node"), "ruled")).filter("ruled = 'block'")
    # Addresses that no link joins are components of their own.
    component = F.coalesce("component", "node")
    bad = blocked.select("node").distinct().join(groups, "node", "left").select(component.alias("root")).distinct()
    judged = own.join(groups, "node", "left").withColumn("root", component).join(bad.withColumn("bad", F.lit(True)), "root", "left")
    verdict = F.coalesce("ruled", F.when(F.col("bad"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
