"""Tests for declarative data quality checks and the overall result of a run."""

import pytest
from pyspark.sql.functions import col, lit

from flagfall.datasets import Warehouse
from flagfall.operators.checks import (
    WARN,
    accepted_values,
    assertion,
    not_null,
    relationships,
    run_checks,
    unique,
    find_violations,
)
from flagfall.plans.facts import build_trip_facts
from flagfall.quality.suite import fact_checks, staging_checks, store_report
from flagfall.sources.feeds import FEEDS, GREEN
from tests.builders import make_df, make_staged_df, make_trip, collect_sorted_tuples


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        "id int, code int",
        [(1, 1), (1, 8), (1, 8), (2, 9), (None, None), (None, 1)],
    )


def test_counts_failures_for_each_check_type(spark, rows):
    parent_df = make_df(spark, "known int", [(1,), (1,), (None,)])
    checks = [
        unique("id"),
        not_null("id"),
        accepted_values("code", [1], severity=WARN),
        relationships("code", parent_df, "known"),
        assertion("is_small", "code", col("code") > 100),
    ]
    assert collect_sorted_tuples(run_checks(rows, checks)) == [
        ("accepted_values", "code", "warn", 2, "warn"),
        ("is_small", "code", "error", 0, "pass"),
        ("not_null", "id", "error", 2, "fail"),
        ("relationships", "code", "error", 3, "fail"),
        ("unique", "id", "error", 1, "fail"),
    ]


def test_find_violations_lists_row_once_per_failed_check(rows):
    violations_df = find_violations(
        rows, [not_null("id"), not_null("code"), accepted_values("code", [1, 8])]
    )
    assert collect_sorted_tuples(
        violations_df, "id", "code", "check_name", "column_name", "value"
    ) == [
        (None, None, "not_null", "code", None),
        (None, None, "not_null", "id", None),
        (None, 1, "not_null", "id", None),
        (2, 9, "accepted_values", "code", "9"),
    ]


def test_suite_has_26_staging_and_9_fact_checks(zones):
    assert sum(len(staging_checks(feed, zones)) for feed in FEEDS) == 26
    assert len(fact_checks()) == 9


def test_fact_checks_detect_corrupted_table(spark, zones):
    facts_df = build_trip_facts(make_staged_df(spark, [make_trip()]), zones)
    corrupted_df = facts_df.union(
        facts_df.withColumns({"payment_type": lit(4), "total_amount": lit(-1.0)})
    )
    failed_df = run_checks(corrupted_df, fact_checks()).filter("status = 'fail'")
    assert collect_sorted_tuples(failed_df, "check_name", "failures") == [
        ("accepted_values", 1),
        ("no_negative_revenue_in_facts", 1),
        ("unique", 1),
    ]


@pytest.mark.parametrize(
    ("fault", "outcome"),
    [({"trip_type": 3}, (True, 0, 1)), ({"vendorid": None}, (False, 1, 0))],
)
def test_run_fails_on_errors_but_not_warnings(spark, zones, tmp_path, fault, outcome):
    report_df = run_checks(
        make_staged_df(spark, [make_trip(**fault)], GREEN), staging_checks(GREEN, zones)
    )
    result = store_report(Warehouse.create(spark, str(tmp_path)), report_df)
    assert (result.passed, result.errors, result.warnings) == outcome
    assert spark.read.parquet(str(tmp_path / "dq_report")).count() == 13
