from __future__ import annotations

import math

import pytest

from hailstar.quality import queries, suite
from hailstar.quality.checks import Check, failing_rows, run_checks
from hailstar.quality.profiles import column_profiles
from hailstar.quality.rejections import quarantine
from hailstar.services import GREEN, YELLOW
from hailstar.sources.literals import create_literal_df
from tests.compare import connect, records
from tests.rows import RULE_SCHEMA, parse_timestamp, feeds, make_trip, write_inputs

EXPECTED_RESULTS = {
    Check("not_null", "AMOUNT"): (1, "error"),
    Check("not_null", "odd `name`", severity="warn"): (1, "warn"),
    Check("non_negative", "amount"): (1, "error"),
    Check("non_negative", "id"): (0, "pass"),
    Check("max_less_than", "amount", "13.7"): (2, "error"),
    Check("max_less_than", "amount", "-1.5"): (4, "error"),
    Check("max_less_than", "id", "9007199254740992.5"): (1, "error"),
    Check("max_less_than", "id", "9" * 60): (0, "pass"),
    Check("max_less_than", "amount", "ten"): (0, "pass"),
    Check("max_less_than", "amount", "1e0"): (0, "pass"),
    Check("max_less_than", "amount", "0 OR true"): (0, "pass"),
    Check("max_less_than", "amount"): (0, "pass"),
    Check("column_a_lte_column_b", "id", "Amount"): (1, "error"),
    Check("max_timestamp_lte_fixed", "seen", "2024-03-10"): (1, "error"),
    Check("min_timestamp_gte_fixed", "seen", "2024-03-10 02:30:00"): (2, "error"),
    Check("min_timestamp_gte_fixed", "seen", "2025-02-30"): (0, "pass"),
    Check("min_timestamp_gte_fixed", "seen", "2025-01-01T00:00:00"): (0, "pass"),
    Check("unique", "amount"): (1, "error"),
    Check("unique", "seen"): (0, "pass"),
    Check("unique", "odd `name`"): (1, "error"),
    Check("is_odd", "id", condition="id % 2 = 0"): (2, "error"),
    Check("unparsable", "id", condition="id >"): (None, "invalid"),
    Check("misspelt", "id", condition="idd > 0"): (None, "invalid"),
    Check("no_condition", "id", condition="id + 1"): (None, "invalid"),
    Check("not_per_row", "id", condition="sum(id) > 0"): (None, "invalid"),
    Check("one_of", "absent"): (None, "invalid"),
    Check("unique", "absent"): (None, "missing_column"),
    Check("column_a_lte_column_b", "odd `name`"): (None, "missing_column"),
    Check("column_a_lte_column_b", "seen", "amount"): (None, "invalid"),
    Check("non_negative", "odd `name`"): (None, "invalid"),
    Check("max_timestamp_lte_fixed", "amount", "never"): (None, "invalid"),
}


@pytest.fixture
def rows(spark):
    values = [
        (1, 13.7, parse_timestamp("2024-03-10"), "a"),
        (2, math.nan, parse_timestamp("2024-03-10 02:30"), "a"),
        (3, math.nan, parse_timestamp("2024-03-09"), "a"),
        (4, None, None, "A"),
        (2**53 + 1, -1.0, None, None),
    ]
    schema = "id BIGINT, amount DOUBLE, seen TIMESTAMP_NTZ, `odd ``name``` STRING"
    return create_literal_df(spark, values, schema)


def test_each_check_reports_failure_count_and_status(rows):
    results_df = run_checks(rows, dict(enumerate(EXPECTED_RESULTS))).orderBy("check_id")
    assert (
        dict(zip(EXPECTED_RESULTS, records(results_df.select("failures", "status"))))
        == EXPECTED_RESULTS
    )


def test_failing_rows_appear_once_per_check(rows):
    checks = [Check("not_null", column) for column in ("amount", "seen", "absent")]
    assert sorted(records(failing_rows(rows, checks).select("column_name", "id"))) == [
        ("amount", 4),
        ("seen", 4),
        ("seen", 2**53 + 1),
    ]
    assert failing_rows(rows, checks[2:]).isEmpty()


def test_rules_are_read_from_table_in_batches(spark, rows, monkeypatch):
    monkeypatch.setattr(suite, "_RULES_PER_SCAN", 2)
    rules = [
        (-1, "sample", "amount", "not_null", None, None),
        (2, "sample", "amount", "not_null", None, "WARN"),
        (3, "sample", "amount", "not_null", None, "warn"),
        (4, "Sample", "amount", "not_null", None, None),
        (5, "sample", "amount", "NOT_NULL", None, None),
        (6, "sample", "absent", "not_null", None, None),
    ]
    results_df = suite.run_rules(
        create_literal_df(spark, rules, RULE_SCHEMA), {"sample": rows}
    )
    assert sorted(records(results_df)) == [
        (-1, 1, "error"),
        (2, 1, "error"),
        (3, 1, "warn"),
        (4, None, "invalid"),
        (5, None, "invalid"),
        (6, None, "missing_column"),
    ]


def test_declared_rule_failure_counts_match_reference_sql(spark, small_tables):
    violation_templates = {
        "not_null": "{column} IS NULL",
        "non_negative": "{column} < 0",
        "max_less_than": "{column} + 0 > TRY_CAST('{argument}' AS DOUBLE)",
        "column_a_lte_column_b": "{column} > {argument}",
        "max_timestamp_lte_fixed": "{column} > TRY_CAST('{argument}' AS TIMESTAMP)",
        "min_timestamp_gte_fixed": "{column} < TRY_CAST('{argument}' AS TIMESTAMP)",
        "unique": "{column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1",
    }
    conn = connect(small_tables)
    failure_counts = dict(
        records(queries.declared_rule_checks(spark, small_tables).drop("status"))
    )
    rules = conn.sql("FROM quality_rules").fetchall()
    valid_rules = [rule for rule in rules if failure_counts[rule[0]] is not None]
    assert len(failure_counts) == len(rules) > len(valid_rules) > len(rules) / 2
    for rule_id, table, column, check, argument, _ in valid_rules:
        condition = violation_templates[check].format(column=column, argument=argument)
        violations = conn.sql(f"SELECT 1 FROM {table} WHERE {condition}").fetchall()
        assert failure_counts[rule_id] == len(violations), rule_id


def test_suite_reports_all_checks_on_empty_input(spark, tmp_path):
    assert [len(suite.silver_checks(service)) for service in (YELLOW, GREEN)] == [
        34,
        36,
    ]
    counts_df = (
        queries.silver_check_suite(spark, write_inputs(tmp_path))
        .groupBy("status")
        .count()
    )
    assert dict(records(counts_df)) == {"pass": 66, "missing_column": 4}


def test_quarantine_lists_all_rejection_reasons_in_order(spark):
    invalid_trip = make_trip(
        "2077-07-07",
        fare_amount=-1,
        trip_distance=math.nan,
        trip_type=None,
        dropoff=None,
    )
    common_reasons = (
        "dropoff_datetime:null,fare_amount:low,pickup_datetime:high,trip_distance:high"
    )
    assert records(
        quarantine(feeds(spark, [invalid_trip, make_trip()], [invalid_trip])).select(
            "reasons"
        )
    ) == [
        (common_reasons,),
        (f"{common_reasons},trip_type:null",),
    ]


def test_profiles_distinguish_large_ids_and_treat_signed_zeros_as_equal(spark):
    values = zip((2**53, 2**53 + 1, None, None), (0.0, -0.0, math.nan, None))
    profiles_df = column_profiles(
        feeds(spark, [make_trip(vendorid=a, extra=b) for a, b in values])
    )
    stats_by_column = {row[2]: row[3:] for row in records(profiles_df)}
    assert stats_by_column["vendorid"][:5] == (4, 2, 0, 0, 2)
    assert stats_by_column["extra"] == (4, 1, 1, 0, 1, 0.0, 0.0)
    assert stats_by_column["airport_fee"] == (4, 4, 0, 0, 0, None, None)
