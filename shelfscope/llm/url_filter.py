"""URL filter: explicit rules first, then trust and distrust carried over the link graph.

A rule names a host and a path prefix and fits the host with all its
subdomains; the longest fitting rule decides. Where no rule fits, the host's
place in the link graph decides. Trust starts at hosts with allowed pages and
follows links forward (personalised PageRank). Distrust starts at hosts with
blocked pages and follows links backward, to the hosts that link to them. A host
is blocked if its distrust reaches a threshold and exceeds its trust.

A null or malformed URL has an empty host and path and is allowed. Null pages
have no links. Relative links stay on their host and carry nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.line_dedup import lookup
from shelfscope.session import stored_once

# An absolute or protocol-relative link target up to the end of its host.
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Scores change no more than by this much a round when they are taken as final.
TOLERANCE = 1e-3


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Number of the longest rule that fits, or null; rules of equal length keep their order."""
    order = sorted(range(len(rules)), key=lambda n: -len(str(rules[n])))
    fits = [
        F.when(((host == rules[n].host) | host.endswith("." + rules[n].host)) & path.startswith(rules[n].path), F.lit(n)) for n in order
    ]
    return F.coalesce(*fits, F.lit(None).cast("int"))


def host_links(hosts: Column, html: Column, pages: DataFrame) -> DataFrame:
    """(source, target, share): the links between different hosts; a source's shares add up to 1."""
    found = pages.select(hosts.alias("source"), F.explode(F.array_distinct(F.regexp_extract_all(html, F.lit(LINK), 1))).alias("target"))
    found = found.select("source", F.translate("target", UPPER, LOWER).alias("target")).filter("source <> '' and source <> target")
    return found.groupBy("source", "target").agg(F.count("*").alias("pages"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float, tolerance: float = TOLERANCE) -> DataFrame:
    """(host, score) of PageRank over ``links(a, b, pages)`` that restarts at ``seeds(host, seed)``.

    Each round carries on what the one before has brought, until that is less than ``tolerance`` for every host.
    """
    total = links.groupBy("a").agg(F.sum("pages").alias("total")).select(F.col("a").alias("_a"), "total")
    links = stored_once(links.join(total, F.col("a") == F.col("_a")).select("a", "b", (F.col("pages") / F.col("total")).alias("share")))
    new = scores = seeds.filter("seed > 0").select("host", (F.col("seed") * (1 - damping)).alias("score"))
    while True:
        carried = links.join(new, F.col("a") == F.col("host")).select(F.col("b").alias("host"), (F.col("share") * F.col("score") * damping).alias("score"))
        new = stored_once(carried.groupBy("host").agg(F.sum("score").alias("score")))
        if new.filter(F.col("score") >= tolerance).isEmpty():
            return scores
        scores = stored_once(scores.unionByName(new).groupBy("host").agg(F.sum("score").alias("score")))


def filter_urls(pages: DataFrame, rules: list[Rule], damping: float = 0.85, threshold: float = 0.05) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages(page_id, url, html)``.

    A host's seed is the share of its pages that rules allow or block. With the
    default threshold a host is distrusted from a third of its own pages on, or
    when as much reaches it through its links.
    """
    judged = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    judged = judged.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    names = F.array(*[F.lit(str(r)) for r in rules])
    verdicts = F.array(*[F.lit(r.verdict) for r in rules])
    judged = judged.withColumn("rule", F.get(names, F.col("_rule"))).withColumn("_said", F.get(verdicts, F.col("_rule")))

    said = lambda verdict: F.avg(F.when(F.col("_said") == verdict, 1.0).otherwise(0.0))
    seeds = stored_once(judged.filter("host <> ''").groupBy("host").agg(said("allow").alias("allowed"), said("block").alias("blocked")))
    links = stored_once(host_links(host(F.col("url")), F.col("html"), pages))
    forward = links.select(F.col("source").alias("a"), F.col("target").alias("b"), "pages")
    backward = links.select(F.col("target").alias("a"), F.col("source").alias("b"), "pages")
    trust = propagate(forward, seeds.select("host", F.col("allowed").alias("seed")), damping)
    distrust = propagate(backward, seeds.select("host", F.col("blocked").alias("seed")), damping)
    bad = distrust.join(trust.select(F.col("host").alias("_host"), F.col("score").alias("trust")), F.col("host") == F.col("_host"), "left")
    bad = bad.filter((F.col("score") >= threshold) & (F.col("score") > F.coalesce("trust", F.lit(0.0)))).select(F.col("host").alias("_host"))

    # A popular host may have a large share of all pages; few blocked hosts leave the pages where they are.
    judged = judged.join(lookup(stored_once(bad)), F.col("host") == F.col("_host"), "left")
    by_graph = F.when(F.col("_host").isNotNull(), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("_said", by_graph).alias("verdict"))
