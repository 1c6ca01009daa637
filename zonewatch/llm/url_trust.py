"""Allow or block URLs by rules, and by trust that spreads over the links between hosts.

Hosts that the rules allow are seeds of trust, which flows along links
(personalised PageRank).  Hosts that they block are seeds of distrust, which
flows against the links: who links to a blocked host is suspect, by the share of its
links that lead there and however many others do the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatch.llm.common import stored

LINK = r"""(?i)(?:href|src|action)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for null or without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _domains(host: Column) -> Column:
    """The host and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host the rules of its domains, longest first."""
    rules = rules.select("rule", F.col("verdict").alias("says"), F.regexp_extract("rule", "^[^/]*", 0).alias("domain"),
                         F.regexp_extract("rule", "/.*$", 0).alias("below"))
    fitting = F.struct(F.length("rule").alias("size"), "rule", "says", "below")
    return (hosts.select("host", F.explode(_domains(F.col("host"))).alias("domain")).join(rules, "domain")
            .groupBy("host").agg(F.sort_array(F.collect_set(fitting), asc=False).alias("rules")))


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, n``: links between different hosts in the pages' HTML."""
    own, _ = host_and_path(F.col("url"))
    found = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1)))
    return (pages.select(own.alias("source"), found.alias("target"))
            .select("source", F.translate("target", UPPER, LOWER).alias("target")).where("source <> target")
            .groupBy("source", "target").agg(F.count("*").alias("n")))


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.85, least: float = 1e-4) -> DataFrame:
    """``host, trust, distrust`` from ``seeds`` of the same columns, spread over ``links``.

    Trust follows links, and a host divides it among those it links to.  Distrust
    runs against them: a host gets the mean distrust of those it links to.  Both
    count by number of links.  Ends when no host changes by ``least``; with a
    damping below one, changes shrink by that factor each time.
    """
    out = links.groupBy("source").agg(F.sum("n").alias("all"))
    edges = stored(links.join(out, "source").select(F.lit("trust").alias("kind"), F.col("source").alias("host"),
                                                    F.col("target").alias("to"), (F.col("n") / F.col("all")).alias("part"))
                   .unionByName(links.join(out, "source").select(
                       F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"),
                       (F.col("n") / F.col("all")).alias("part"))), "host-edges")
    start = reduce(DataFrame.unionByName, (seeds.where(F.col(k) > 0).select(F.lit(k).alias("kind"), "host", (
        (1 - damping) * F.col(k)).alias("value")) for k in ("trust", "distrust")))
    start = stored(start, "host-seeds")
    ranks = start
    while True:
        moved = edges.join(ranks, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (damping * F.col("part") * F.col("value")).alias("value"))
        new = stored(start.unionByName(moved).groupBy("kind", "host").agg(F.sum("value").alias("value")), "host-ranks")
        change = (new.unionByName(ranks.withColumn("value", -F.col("value"))).groupBy("kind", "host")
                  .agg(F.abs(F.sum("value")).alias("change")).agg(F.max("change")).first()[0])
        ranks = new
        if change is None or change < least:
            break
    value = {k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("value"))), F.lit(0.0)) for k in ("trust", "distrust")}
    return ranks.groupBy("host").agg(*(v.alias(k) for k, v in value.items()))


def judge_urls(pages: DataFrame, rules: DataFrame, damping: float = 0.85, threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``pages``.

    ``rules`` has ``rule`` (a domain and the start of a path, like
    ``example.com/de/``) and ``verdict`` (allow or block).  The longest rule that
    fits decides.  Without one the host decides: it is blocked if its distrust
    exceeds its trust by ``threshold`` of what a host gets that the rules block
    on every page.  Hosts that no link or rule reaches are allowed.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    counts = stored(urls.groupBy("host").agg(F.count("*").alias("pages")), "url-hosts")
    by_host = stored(_rules_of_hosts(counts, rules), "url-host-rules")
    first = F.get(F.filter("rules", lambda r: F.col("path").startswith(r["below"])), 0)
    ruled = urls.join(by_host, "host", "left").select("page_id", "host", "path", first.alias("found"))
    share = {k: F.sum(F.when(F.col("found.says") == v, 1).otherwise(0)) / F.count("*")
             for k, v in (("trust", "allow"), ("distrust", "block"))}
    seeds = ruled.groupBy("host").agg(*(v.alias(k) for k, v in share.items()))
    ranks = spread(seeds, stored(host_links(pages), "host-links"), damping)
    # one stored row per host and a single join, which can be split for a host with very many pages
    hosts = stored(counts.join(by_host, "host", "left").join(ranks, "host", "left").select(
        "host", "rules", F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust")), "url-host-verdicts")
    bad = F.col("distrust") - F.col("trust") > threshold * (1 - damping)
    return urls.join(hosts, "host").select("page_id", "host", "path", first.alias("found"), "trust", "distrust").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.says", F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
