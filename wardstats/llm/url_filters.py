"""URL rules, and trust that spreads over links for hosts without a rule.

Trust starts at hosts that a rule allows and follows links; distrust starts at
hosts that a rule blocks and follows links backwards, as who links to blocked
hosts is suspect. Both are personalised PageRanks over distinct host pairs. A
host without a rule is blocked when distrust outweighs trust.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.llm.corpus import keep_table
from wardstats.sources.tables import read_table

#: Blocked and allowed parts of the web: host (with its subdomains), then path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Share of a host's rank that it passes on, and the relative change of any host's rank in a round at which ranks are settled.
DAMPING, TOLERANCE = 0.6, 1e-4
#: Rounds between two looks at the change.
ROUNDS = 4
#: A host is blocked when distrust makes up more than this of its rank.
DISTRUST_SHARE = 0.5

LINKED_HOST = r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def lower_ascii(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds a url's host and path; both are empty for a url without "://"."""
    part = lambda i: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return pages.withColumns({"host": lower_ascii(part(1)), "path": part(2)})


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits host and path, else NULL."""
    return F.coalesce(*(F.when(_fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))), F.lit(None).cast("string"))


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct pairs of hosts: those that pages link to, and each host with the domain above it."""
    linked = pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST)))).alias("dst"))
    above = pages.select("host").distinct().select("host", F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1).alias("domain"))
    pairs = linked.select("src", lower_ascii(F.col("dst")).alias("dst")).union(above).union(above.select("domain", "host"))
    return pairs.where("src <> dst and src <> '' and dst <> ''").distinct()


def spread_trust(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Trust and distrust of every host that either reaches.

    ``edges`` has src and dst, ``seeds`` host, kind (allow or block) and weight.
    Ranks are passed on until no new host is reached and none changes by more
    than ``tolerance`` of its rank.
    """
    ways = edges.select(F.lit("allow").alias("kind"), "src", "dst").union(edges.select(F.lit("block"), "dst", "src"))
    degree = ways.groupBy("kind", "src").agg(F.count("*").alias("degree"))
    ways = keep_table(ways.join(degree, ["kind", "src"]), "host-edges")
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = keep_table(seeds.join(total, "kind").select("kind", "host", ((1 - damping) * F.col("weight") / F.col("total")).alias("rank")), "host-seeds")
    # Each round's ranks and those of the round before take the same steps, so the change needs no join.
    seeded = start.withColumn("earlier", F.col("rank"))
    rank, settled = start.withColumn("earlier", F.lit(0.0)), False
    while not settled:
        for _ in range(ROUNDS):
            share = [(damping * F.col(c) / F.col("degree")).alias(c) for c in ("rank", "earlier")]
            passed = ways.join(rank, (ways.kind == rank.kind) & (ways.src == rank.host)).select(ways.kind, F.col("dst").alias("host"), *share)
            rank = seeded.union(passed).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("earlier").alias("earlier"))
        rank = keep_table(rank, "host-ranks")
        settled = rank.where(F.col("rank") - F.col("earlier") > tolerance * F.col("rank")).isEmpty()
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0))
    return rank.groupBy("host").agg(of("allow").alias("trust"), of("block").alias("distrust"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Whether to keep each page: page_id, host, path, rule, verdict, trust, distrust.

    The longest fitting rule decides; without one, the host's trust does, and
    a host that no seed reaches is allowed. A NULL url or html has no host or
    links; rows with a NULL or repeated page_id stay.
    """
    parts = with_host_and_path(pages.select("page_id", "url", "html")).withColumn("rule", matching_rule(rules))
    verdict = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    seeded = parts.where("rule is not null").groupBy("host", "rule").agg(F.count("*").alias("weight")).withColumn("kind", verdict)
    # A rule that blocks one part of a host says nothing about the others.
    seeds = seeded.where((F.col("kind") == "allow") | F.col("rule").endswith("/") & (F.instr("rule", "/") == F.length("rule")))
    trust = spread_trust(host_edges(parts), seeds.groupBy("host", "kind").agg(F.sum("weight").alias("weight")))
    judged = parts.drop("html", "url").join(trust, "host", "left").fillna(0.0, ["trust", "distrust"])
    suspect = F.col("distrust") > DISTRUST_SHARE * (F.col("trust") + F.col("distrust"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(verdict, F.when(suspect, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every url of the pages table."""
    return judge_urls(read_table(spark, root, "pages"))
