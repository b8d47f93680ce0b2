"""URL filter: written rules first, and for all other pages the trust and distrust that reach their host.

Rules allow or block parts of the web. What they say about a host's pages is the seed of
two personalised PageRanks over the graph of hosts: trust follows links, since good hosts
seldom link to bad ones; distrust goes against them, since who links to blocked hosts is
suspect. A host with clearly more distrust than trust is blocked. Everything here is a
column expression, a join or an aggregate.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.columns import unused
from eddy.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A link to another host: an absolute address, or one that only leaves out the protocol.
FAR_LINK = r"""(?i)\shref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""
#: The longest host name that DNS allows.
LONGEST_HOST = 253


class Rule(NamedTuple):
    """Verdict (allow or block) on a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> Column:
    """Struct of the host (A-Z in lower case) and the path; both are empty if the url is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)", 1), F.lit(""))
    host, path = (F.regexp_extract(rest, r"(?s)^([^/?#]*)([^?#]*)", i) for i in (1, 2))
    return F.struct(F.translate(host, UPPER, LOWER).alias("host"), path.alias("path"))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of the text and the verdict of the longest rule that fits, else null; of equal rules, one that blocks."""
    chosen = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen if rules else F.lit(None).cast("struct<rule string, verdict string>")


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Edges (source, target, weight) between different hosts.

    The weight is the number of links from pages of one to the other. Besides, a host and
    the domain it belongs to are linked both ways, up to a domain of two labels: whoever
    runs a domain gives out its subdomains.
    """
    host = host_and_path(F.col(url_col))["host"]
    far = F.transform(F.regexp_extract_all(F.coalesce(F.col(html_col), F.lit("")), F.lit(FAR_LINK), 1), lambda h: F.translate(h, UPPER, LOWER))
    links = pages.select(host.alias("source"), F.explode(far).alias("target"))
    labels = F.split("source", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = links.select("source").union(links.select("target")).union(pages.select(host)).distinct()
    chain = hosts.where((F.length("source") <= LONGEST_HOST) & (F.size(labels) > 2)).select(above.alias("chain"))
    steps = chain.select(F.explode(F.arrays_zip(F.slice("chain", 1, F.size("chain") - 1).alias("low"), F.slice("chain", 2, F.size("chain")).alias("high"))).alias("s"))
    steps = steps.select("s.low", "s.high").distinct()
    own = steps.select(F.col("low").alias("source"), F.col("high").alias("target")).union(steps.select("high", "low"))
    every = links.union(own).where("source <> target and source <> '' and target <> ''")
    return every.groupBy("source", "target").agg(F.count("*").alias("weight"))


def propagated(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """Trust and distrust of every host that any reaches, from ``seeds(host, trust, distrust)``.

    Each round a host passes the share ``damping`` of its trust on to the hosts it links to,
    and of its distrust back to those that link to it, by the links' weights. The seeds hold
    absolute amounts, such as numbers of pages, so the two results can be compared.
    """
    out = links.groupBy("source").agg(F.sum("weight").alias("out"))
    into = links.groupBy("target").agg(F.sum("weight").alias("into"))
    shares = links.join(out, "source").join(into, "target")
    ahead = shares.select("source", "target", (damping * F.col("weight") / F.col("out")).alias("trusts"), F.lit(0.0).alias("distrusts"))
    back = shares.select("target", "source", F.lit(0.0), damping * F.col("weight") / F.col("into"))
    flows = ahead.union(back).groupBy("source", "target").agg(F.sum("trusts").alias("trusts"), F.sum("distrusts").alias("distrusts"))
    flows = staged(flows, "host-flows")
    start = seeds.select("host", *((F.col(c) * (1 - damping)).alias(c) for c in ("trust", "distrust")))
    start = staged(start, "host-seeds")
    now = start
    for n in range(1, rounds + 1):
        moved = now.join(flows, now["host"] == flows["source"])
        moved = moved.select(F.col("target").alias("host"), F.col("trust") * F.col("trusts"), F.col("distrust") * F.col("distrusts"))
        now = start.union(moved).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if n % 5 == 0 or n == rounds:
            now = staged(now, "host-trust")
    return now


def judged(pages: DataFrame, rules: list[Rule], ratio: float = 2.0, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` plus host, path, rule and verdict (allow or block); such columns of the input are replaced.

    The longest fitting rule decides. Where none fits, ``rule`` is null and the page is
    blocked if its host has more than ``ratio`` times as much distrust as trust; a host that
    neither reaches is allowed. A url that is null or has no ``://`` has an empty host, which
    no rule fits and no link reaches. Repeated pages are judged alike and each count as a
    seed. The rules are a short written policy, kept in the plan itself.
    """
    at = unused("judged", pages)
    rows = pages.withColumn(at, host_and_path(F.col(url_col)))
    rows = rows.withColumn(at, F.struct(f"{at}.*", fitting_rule(F.col(at)["host"], F.col(at)["path"], rules).alias("by")))
    verdict = F.col(at)["by"]["verdict"]
    seeds = rows.where(verdict.isNotNull()).groupBy(F.col(at)["host"].alias("host")).agg(
        F.count_if(verdict == "allow").alias("trust"), F.count_if(verdict == "block").alias("distrust")
    )
    bad = propagated(host_links(pages, url_col, html_col), seeds).where(F.col("distrust") > ratio * F.col("trust"))
    shunned = unused("shunned", rows)
    rows = rows.join(bad.select(F.col("host").alias(shunned)), F.col(at)["host"] == F.col(shunned), "left")
    verdict = F.coalesce(verdict, F.when(F.col(shunned).isNotNull(), "block").otherwise("allow"))
    results = {"host": F.col(at)["host"], "path": F.col(at)["path"], "rule": F.col(at)["by"]["rule"], "verdict": verdict}
    return rows.withColumns(results).drop(at, shunned)
