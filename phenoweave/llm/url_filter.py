"""Allow or block pages by address rules, and by what their host links to where no rule fits.

Trust flows from hosts of allowed pages along links, distrust from hosts of blocked pages
against them: who links to blocked hosts is suspect. Both are personalised PageRanks over the
host graph, and a host is blocked if its distrust outweighs its trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Fits pages of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), *_LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    chosen = F.lit(None)
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, named).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and number ``n`` of links between different hosts."""
    links = F.array_distinct(F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), F.lit(1)))
    found = pages.select(host_of(F.col("url")).alias("source"), F.explode(links).alias("link"))
    target = host_of(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")))
    edges = found.select("source", target.alias("target")).where("source <> target and source <> '' and target <> ''")
    return edges.groupBy("source", "target").agg(F.count("*").alias("n"))


def personalised_rank(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """``host`` and ``rank`` in a walk that restarts at ``seeds``, until less than ``tolerance`` of all rank is on its way.

    Each round passes on only what arrived in the one before, so it reaches a link further and its
    work shrinks with what is left.

    ``edges`` has ``source``, ``target`` and ``n``; ``seeds`` has ``host`` and ``weight``, which sum
    to 1. Only hosts that the walk reaches have a row. What reaches a host without links is lost.
    """
    out = edges.groupBy("source").agg(F.sum("n").alias("total"))
    shares = edges.join(out, "source").select("source", "target", (F.col("n") / F.col("total")).alias("share")).checkpoint()
    restart = seeds.select("host", (F.col("weight") * (1 - damping)).alias("rank"))
    arrived, parts = restart, [restart]
    if shares.isEmpty():
        return restart
    add = lambda: reduce(DataFrame.union, parts).groupBy("host").agg(F.sum("rank").alias("rank"))
    left = 1.0
    while left >= tolerance:
        passed = shares.join(arrived, F.col("source") == F.col("host"))
        passed = passed.select(F.col("target").alias("host"), (F.col("share") * F.col("rank") * damping).alias("rank"))
        arrived = passed.groupBy("host").agg(F.sum("rank").alias("rank")).checkpoint()
        left = arrived.agg(F.sum("rank")).first()[0] or 0.0
        parts.append(arrived)
        if len(parts) == 16:
            parts = [add().checkpoint()]
    return add()


def host_verdicts(pages: DataFrame, rules: Sequence[Rule], threshold: float = 1.0) -> DataFrame:
    """``host``, ``trust``, ``distrust`` and ``blocked`` for every host with either."""
    url = F.col("url")
    judged = pages.select(host_of(url).alias("host"), fitting_rule(host_of(url), path_of(url), rules).alias("r"))
    seeds = judged.where("r is not null").groupBy("host", "r.verdict").agg(F.count("*").alias("n")).checkpoint()
    totals = {row.verdict: row.n for row in seeds.groupBy("verdict").agg(F.sum("n").alias("n")).collect()}
    chosen = lambda verdict: seeds.where(F.col("verdict") == verdict).select("host", (F.col("n") / totals.get(verdict, 1)).alias("weight"))
    links = host_links(pages).checkpoint()
    against = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "n")
    trust = personalised_rank(links, chosen("allow")).withColumnRenamed("rank", "trust")
    distrust = personalised_rank(against, chosen("block")).withColumnRenamed("rank", "distrust")
    both = trust.join(distrust, "host", "full").na.fill(0.0, ["trust", "distrust"])
    return both.withColumn("blocked", F.col("distrust") > threshold * F.col("trust"))


def judged_pages(pages: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 1.0) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of every page.

    The longest fitting rule decides, else the host's ranks; equal ranks allow, and so does a host that
    neither rank reaches. A null url, or one without ``://``, has an empty host and path and is allowed unless a
    rule fits. A null ``page_id`` is passed on, repeated rows each get a row, a null ``html`` has no
    links, and other columns are not read.
    """
    url = F.coalesce("url", F.lit(""))
    pages = pages.select("page_id", url.alias("url"), "html")
    ranked = host_verdicts(pages, rules, threshold)
    named = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = named.withColumn("r", fitting_rule(F.col("host"), F.col("path"), rules)).join(ranked, "host", "left")
    by_rank = F.when(F.coalesce("blocked", F.lit(False)), "block").otherwise("allow")
    return found.select(
        "page_id", "host", "path", "r.rule", F.coalesce("r.verdict", by_rank).alias("verdict"), "trust", "distrust"
    )
