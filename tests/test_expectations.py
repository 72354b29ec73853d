from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql.functions import col

from tellerlake.operators.expectations import Rule, RuleSet, matching, one_of, required
from tests.support import create_df, collect_sorted_tuples

RULES = RuleSet(
    Rule("has_id", required("id"), "fail"),
    Rule("positive", "amount > 0"),
    Rule("small", "amount < 9", "warn"),
)


@pytest.fixture
def rows(spark):
    return create_df(spark, "id int, amount int", [(1, 5), (2, -5), (3, None), (4, 50)])


def test_drop_rules_require_true_predicate_and_warn_rules_only_count_violations(rows):
    observation = Observation()
    assert sorted(row.id for row in RULES.enforce(rows, observation).collect()) == [
        1,
        4,
    ]
    assert observation.get == {"has_id": 0, "positive": 2, "small": 2}


def test_fail_rule_raises_even_if_row_would_be_dropped(spark):
    with pytest.raises(PySparkException, match="has_id"):
        RULES.enforce(
            create_df(spark, "id int, amount int", [(1, 5), (None, -5)])
        ).count()


def test_quarantine_includes_null_predicate_rows_only_when_requested(rows):
    assert collect_sorted_tuples(RULES.quarantine(rows), "id", "failed_rules") == [
        (2, ["positive"]),
        (4, ["small"]),
    ]
    assert (3, ["positive", "small"]) in collect_sorted_tuples(
        RULES.quarantine(rows, include_undecided=True), "id", "failed_rules"
    )


def test_metrics_evaluate_every_rule_on_every_row(rows):
    assert collect_sorted_tuples(RULES.metrics(rows)) == [
        ("has_id", "fail", 4, 0),
        ("positive", "drop", 2, 2),
        ("small", "warn", 2, 2),
    ]


def test_rule_accepts_column_predicate(rows):
    assert collect_sorted_tuples(
        RuleSet(Rule("negative", col("amount") < 0)).keep(rows), "id"
    ) == [(2,)]


@pytest.mark.parametrize(
    ("predicate", "kept"),
    [
        (one_of("text", ["it's", "a\\b"]), ["a\\b", "it's"]),
        (matching("text", r"^a\.b$"), ["a.b"]),
    ],
)
def test_predicates_escape_quotes_and_backslashes(spark, predicate, kept):
    df = create_df(spark, "text string", zip(["it's", "a\\b", "a.b", None]))
    assert collect_sorted_tuples(RuleSet(Rule("listed", predicate)).keep(df)) == list(
        zip(kept)
    )


def test_rejects_unknown_actions_and_duplicate_rule_names():
    with pytest.raises(ValueError, match="ignore"):
        Rule("a", "true", "ignore")
    with pytest.raises(ValueError, match="distinct names"):
        RuleSet(Rule("a", "true"), Rule("a", "false"))
