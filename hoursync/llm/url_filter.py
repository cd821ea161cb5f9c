"""Judges page addresses by host and path rules, and carries blocks over to their aliases.

A page may be reached under several addresses: one redirects to another, names
another as its canonical address, or differs only in parts that no server
reads.  Those are links between addresses.  An address that no rule fits is
blocked if a rule blocks anything that it is connected to, unless a rule
allows one of those addresses explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursync.llm.common import components, staged

#: (verdict, rule): the host with its subdomains, then the beginning of the path.
Rules = Sequence[tuple[str, str]]
RULES: Rules = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A tag ends at the next one at the latest, so unclosed tags are not read again and again.
CANONICAL = r"""(?i)<link\b(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*\bcontent\s*=\s*["']?[^"'<>=]*?url\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Rules) -> Column:
    """(rule, verdict) of the longest rule that fits, or NULL."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(slash + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def site_of(url: Column) -> Column:
    """Scheme and host as they are written; empty without ``://``."""
    return F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)


def _without_dots(path: Column) -> Column:
    """A path that starts with ``/``, its ``.`` and ``..`` segments followed."""
    parts = F.split(path, "/")
    up = lambda kept: F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
    kept = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda kept, part: F.when(part == "..", up(kept)).when(part == ".", kept).otherwise(F.array_append(kept, part)),
    )
    # A path that ends in such a segment names a folder.
    return F.concat(F.array_join(kept, "/"), F.when(F.element_at(parts, -1).isin(".", ".."), "/").otherwise(""))


def resolved(address: Column, url: Column) -> Column:
    """The whole address that ``address`` stands for on the page at ``url``; NULL if it isn't a web address."""
    site, path = site_of(url), path_of(url)
    path = F.when(path == "", "/").otherwise(path)
    whole = (
        F.when(address.rlike("(?i)^https?://"), address)
        .when(address.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(address.startswith("//"), F.concat(F.regexp_extract(url, "(?s)^(.*?:)//", 1), address))
        .when(address.startswith("/"), F.concat(site, address))
        .when(address.startswith("#"), url)
        .when(address.startswith("?"), F.concat(site, path, address))
        .otherwise(F.concat(site, F.regexp_extract(path, "(?s)^(.*/)", 1), address))
    )
    full_path = path_of(whole)
    after = F.substring(whole, F.length(site_of(whole)) + F.length(full_path) + 1, F.length(whole))
    dotted = full_path.rlike(r"/\.\.?(/|$)")
    return F.when(dotted, F.concat(site_of(whole), _without_dots(full_path), after)).otherwise(whole)


def plain_address(url: Column) -> Column:
    """The address without its fragment, which is never sent, and without campaign parameters.

    Scheme and host are in lower case, as they are the same in any.
    """
    site = site_of(url)
    bare = F.concat(F.translate(site, UPPER, LOWER), F.substring(url, F.length(site) + 1, F.length(url)))
    bare = F.regexp_replace(bare, r"(?s)#.*$", "")
    bare = F.regexp_replace(bare, r"(?<=[?&])utm_[^&]*(&|$)", "")
    return F.regexp_replace(bare, r"[?&]$", "")


def alias_links(pages: DataFrame) -> DataFrame:
    """(url, alias) for every redirect, canonical address and plain address of a page.

    Relative addresses are taken from the page's own.
    """
    url = F.col("url")
    named = F.array(*(F.regexp_extract("html", pattern, 1) for pattern in (CANONICAL, REFRESH)))
    given = F.filter(F.coalesce(named, F.array().cast("array<string>")), lambda a: a != "")
    whole = F.transform(given, lambda a: plain_address(resolved(F.regexp_replace(a, "(?i)&(amp|#38|#x26);", "&"), url)))
    aliases = F.explode(F.array_append(whole, plain_address(url))).alias("alias")
    return pages.where(url.contains("://")).select("url", aliases).where("alias IS NOT NULL")


def judged_pages(pages: DataFrame, rules: Rules = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    The longest rule that fits an address decides.  Without one, ``rule`` is
    NULL and the addresses connected to it decide: ``block`` if rules block any
    of them and allow none, else ``allow``.  An address that is NULL or has no
    ``://`` has an empty host and path and is allowed.
    """
    links = staged(alias_links(pages).where("url != alias").distinct())
    groups = staged(components(links))
    ruled = groups.withColumn("verdict", rule_for(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"])
    blocked = ruled.groupBy("component").agg(
        (F.max(F.col("verdict") == "block") & ~F.coalesce(F.max(F.col("verdict") == "allow"), F.lit(False))).alias("blocked")
    )
    aliases = groups.join(blocked.where("blocked"), "component").select(F.col("node").alias("url"), "blocked")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    found = pages.select("page_id", "url", host.alias("host"), path.alias("path")).join(staged(aliases), "url", "left")
    own = rule_for(F.col("host"), F.col("path"), rules)
    method = F.when(F.coalesce("blocked", F.lit(False)), "block").otherwise("allow")
    return found.withColumn("_own", own).select(
        "page_id", "host", "path", F.col("_own.rule").alias("rule"), F.coalesce("_own.verdict", method).alias("verdict")
    )
