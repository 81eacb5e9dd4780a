"""URL filtering by allow/block rules and host reputation, using only built-in Spark functions.

Trust propagates from trusted hosts along their links, as in personalised PageRank (Gyöngyi, Garcia-Molina and
Pedersen, "Combating Web Spam with TrustRank", 2004). Distrust propagates backwards from blocked hosts
to the hosts that link to them (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
"""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline_outer,
    lit,
    nvl,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from flagfall.llm.urls import ascii_lower, url_host, url_path
from flagfall.operators.joins import broadcast_if_small
from flagfall.sources.scratch import materialize, work_tables

ALLOW, BLOCK = "allow", "block"

DAMPING = 0.85
TOLERANCE = 1e-4
# Seeds start with a score of 1. A host is blocked if its distrust exceeds its trust by at least this margin.
MAX_DISTRUST = 0.25
LINKS_PER_PARTITION = 250_000

# Hostname keywords that indicate gambling, adult, drug-selling, advertising and spam sites.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HIDDEN_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_LINKED_HOST = r"""(?i)<a(?![^<>]*\bnofollow\b)(?=\s)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    seeds: DataFrame | None = None,
    blocked_words: Collection[str] = BLOCKED_WORDS,
    max_distrust: float = MAX_DISTRUST,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host ``trust`` and ``distrust`` per row.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule matches its host and all subdomains by path
    prefix. The longest matching rule applies, with ties broken by the longer host.
    If no rule matches, the host is blocked when its distrust exceeds its trust by at least ``max_distrust``.

    ``seeds`` has columns ``host`` and ``trusted``. By default, a host is a blocked seed if its name contains one of
    ``blocked_words`` or the rules block most of its pages. Otherwise it is a trusted seed if they allow most.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null HTML has no links.
    Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK} or not all(
        "/" in rule for rule in rules
    ):
        raise ValueError("a rule maps host/path to allow or block")
    parsed = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    with_rules = materialize(parsed).select(
        "*", inline_outer(array(_match_longest_rule(rules)))
    )
    seeds = _derive_seeds(with_rules, blocked_words) if seeds is None else seeds
    scored = with_rules.join(
        broadcast_if_small(
            compute_host_reputation(extract_host_links(pages), seeds, damping)
        ),
        "host",
        "left",
    )
    reputation_verdict = when(
        col("distrust") - col("trust") >= max_distrust, BLOCK
    ).otherwise(ALLOW)
    verdict = coalesce("verdict", reputation_verdict).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict,
        *map(_coalesce_zero, ("trust", "distrust")),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the ``source`` and ``target`` of cross-host links, skipping comments, scripts and nofollow links."""
    targets = array_distinct(
        regexp_extract_all(
            regexp_replace("html", _HIDDEN_MARKUP, ""), lit(_LINKED_HOST), 1
        )
    )
    links = pages.select(
        url_host(col("url")).alias("source"), explode(targets).alias("target")
    )
    return links.withColumn("target", ascii_lower(col("target"))).filter(
        "source != '' AND source != target"
    )


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    links_per_partition: int = LINKS_PER_PARTITION,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from a seed.

    Each seed starts with a mass of 1, and each host splits a ``damping`` fraction of its incoming mass equally
    among its neighbours. This is personalised PageRank, scaled so that thresholds are independent of the number
    of seeds. Iteration stops when the total mass left to propagate is below ``tolerance``, which bounds how far
    any host's trust or distrust is underestimated.

    Each host's links are salted into buckets of about ``links_per_partition`` to avoid skew from high-degree hosts.
    Links are deduplicated. Self-loops, links with a null endpoint and seeds containing a null are ignored.
    """
    if not 0 <= damping < 1 or tolerance <= 0 or links_per_partition < 1:
        raise ValueError(
            "the damping must lie from 0 to below 1, and the tolerance and the size of a part above 0"
        )
    keys = ["trusted", "host"]
    n_salts = ceil(col("degree") / links_per_partition)
    with work_tables(links.sparkSession) as store:
        links = store(
            links.select("source", "target").filter("source != target").distinct()
        )
        edges = links.selectExpr(
            "stack(2, true, source, target, false, target, source) AS (trusted, host, next)"
        )
        degrees = store(edges.groupBy(*keys).agg(count("*").alias("degree")))
        edges = edges.join(
            broadcast_if_small(store(degrees.filter(n_salts > 1))), keys, "left"
        )
        edges = store(
            edges.select(
                *keys,
                "next",
                pmod(xxhash64("next"), nvl(n_salts, lit(1))).alias("part"),
            )
        )

        def store_with_degrees(masses: DataFrame) -> DataFrame:
            return store(masses.join(broadcast_if_small(degrees), keys, "left"))

        deltas = [
            store_with_degrees(
                seeds.select(*keys).dropna().distinct().withColumn("amount", lit(1.0))
            )
        ]
        contrib = (damping * col("amount") / col("degree")).alias("share")
        while _residual_mass(deltas[-1]) * damping / (1 - damping) >= tolerance:
            contribs = deltas[-1].select(
                *keys, explode(sequence(lit(0), n_salts - 1)).alias("part"), contrib
            )
            incoming = edges.join(contribs, [*keys, "part"]).groupBy(
                "trusted", col("next").alias("host")
            )
            deltas.append(
                store_with_degrees(incoming.agg(F.sum("share").alias("amount")))
            )
        totals = expr("sum(if(trusted, amount, 0)) AS trust"), expr(
            "sum(if(trusted, 0, amount)) AS distrust"
        )
        return materialize(
            reduce(lambda acc, df: acc.union(df), deltas).groupBy("host").agg(*totals)
        )


def _residual_mass(masses: DataFrame) -> float:
    """Return the larger of the total trust and total distrust at non-dangling hosts."""
    totals = (
        masses.filter("degree > 0").groupBy("trusted").agg(F.sum("amount")).collect()
    )
    return max((total for _, total in totals), default=0.0)


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    host, path = col("host"), col("path")
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    ):
        domain, _, prefix = rule.partition("/")
        matches = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            f"/{prefix}"
        )
        cases.append(
            when(
                matches,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _derive_seeds(
    page_verdicts: DataFrame, blocked_words: Collection[str]
) -> DataFrame:
    def is_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_words)).cast("array<string>")
    )
    trusted = when(has_blocked_word | is_majority(BLOCK), False).when(
        is_majority(ALLOW), True
    )
    return page_verdicts.groupBy("host").agg(trusted.alias("trusted"))


def _coalesce_zero(name: str) -> Column:
    return coalesce(name, lit(0.0)).alias(name)
