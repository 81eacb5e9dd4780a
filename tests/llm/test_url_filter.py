"""Tests for URL filtering: rules, link extraction, and reputation against an exact linear solve. All sites are synthetic."""

import random

import numpy as np
import pytest

from flagfall.definitions import load_sql_definition
from flagfall.llm import queries
from flagfall.llm.url_filter import (
    ALLOW,
    BLOCK,
    LINKS_PER_PARTITION,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
)
from tests.builders import make_df, collect_sorted_tuples
from tests.comparison import assert_matches_sql
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def make_links_html(*hosts):
    return "".join(f"<a href='https://{host}/page'>link</a>" for host in hosts)


@pytest.mark.parametrize("links_per_part", [LINKS_PER_PARTITION, 3])
def test_reputation_matches_exact_pagerank_solution(spark, links_per_part):
    rng, n_hosts = random.Random(1), 30
    links = [
        (rng.randrange(n_hosts - 3), rng.choice([0, rng.randrange(n_hosts)]))
        for _ in range(120)
    ]
    seeds = [(1, True), (2, True), (2, True), (0, False), (29, False)]
    adjacency = np.zeros((n_hosts, n_hosts))
    for source, target in links:
        adjacency[source, target] = source != target
    links_df = make_df(spark, "source int, target int", [*links, (None, 1), (1, None)])
    seeds_df = make_df(
        spark, "host int, trusted boolean", [*seeds, (None, True), (3, None)]
    )
    reputation_df = compute_host_reputation(
        links_df, seeds_df, 0.5, 1e-3, links_per_part
    )
    actual = np.zeros((n_hosts, 2))
    for host, *scores in reputation_df.collect():
        actual[host] = scores
    for column, (trusted, edges) in enumerate(
        [(True, adjacency), (False, adjacency.T)]
    ):
        transition = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        seed_vector = [(host, trusted) in seeds for host in range(n_hosts)]
        assert actual[:, column] == pytest.approx(
            np.linalg.solve(np.eye(n_hosts) - 0.5 * transition.T, seed_vector), abs=2e-3
        )


def test_distrust_propagates_to_hosts_linking_to_blocked_host(spark):
    sites = {
        "http://big-casino.test/": (make_links_html("victim.test"), BLOCK),
        "http://feeder.test/": (make_links_html("big-casino.test"), BLOCK),
        "http://feeder.test/pardoned/1": (None, ALLOW),
        "http://feeder.test/other": (None, BLOCK),
        "http://farther.test/": (make_links_html("feeder.test"), BLOCK),
        "http://victim.test/": ("", ALLOW),
        "http://www.library.test/": (make_links_html("reporter.test"), ALLOW),
        "http://reporter.test/": (make_links_html("big-casino.test"), ALLOW),
        "http://roads.test/": ("x" * 200_000, ALLOW),
        None: (make_links_html("big-casino.test"), ALLOW),
    }
    rows = [
        (page_id, url, html) for page_id, (url, (html, _)) in enumerate(sites.items())
    ]
    pages = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, rows * 2), "host", "rule", "verdict", "trust"
    )
    verdicts = classify_urls(
        pages, {"library.test/": ALLOW, "feeder.test/pardoned/": ALLOW}
    )
    expected = [
        (page_id, verdict) for page_id, (_, verdict) in enumerate(sites.values())
    ]
    assert collect_sorted_tuples(verdicts, "page_id", "verdict") == sorted(expected * 2)


def test_isolated_seeds_do_not_cause_premature_convergence(spark):
    seeds = spark.range(20_000).selectExpr(
        "concat('seed', id, '.test') AS host", "false AS trusted"
    )
    rows = [
        (1, "http://feeder.test/", make_links_html("seed7.test")),
        (2, "http://far.test/", make_links_html("feeder.test")),
    ]
    verdicts = collect_sorted_tuples(
        classify_urls(make_df(spark, PAGE_SCHEMA, rows), {}, seeds),
        "page_id",
        "verdict",
        "distrust",
    )
    assert verdicts == [
        (1, BLOCK, pytest.approx(0.85)),
        (2, BLOCK, pytest.approx(0.85**2)),
    ]


def test_extracts_only_visible_external_links_without_nofollow(spark):
    page = """<A class=x HREF=//One.test?a><a href="http://two.test">2</a><a href="/own"><a href='http://own.test/'>
        <a href="http://no.test" rel="nofollow"><!-- <a href="http://no.test"> --><abbr href="http://no.test">
        <script>'<a href="http://no.test">'</script><a data-href="http://no.test">"""
    links = extract_host_links(
        make_df(spark, PAGE_SCHEMA, [(1, "http://own.test/", page)])
    )
    assert collect_sorted_tuples(links) == [
        ("own.test", "one.test"),
        ("own.test", "two.test"),
    ]


def test_rules_match_sql_definition(spark, odd_corpus):
    verdicts = queries.url_verdicts(spark, odd_corpus)
    assert_matches_sql(
        verdicts.select("page_id", "host", "path", "rule"),
        odd_corpus,
        load_sql_definition("fitting_url_rules"),
    )
    assert set(collect_sorted_tuples(verdicts, "rule", "verdict")) == {
        *queries.URL_RULES.items(),
        (None, ALLOW),
        (None, BLOCK),
    }
