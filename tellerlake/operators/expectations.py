"""Named data-quality rules for batch and streaming DataFrames.

A rule evaluates to true, false or null (undecided) for each row, and only true passes. Quarantine
output lists the rules that evaluated to false and, optionally, those that evaluated to null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_if,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from tellerlake.functions.logic import all_of, any_of

RULE_RESULTS_COLUMN = "_verdicts"


class Action(StrEnum):
    """The action to take when a row violates a rule."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A named predicate (Spark SQL expression or Column) and the action to take on violation."""

    name: str
    predicate: str | Column
    action: Action | str = Action.DROP

    def __post_init__(self) -> None:
        object.__setattr__(self, "action", Action(self.action))

    def verdict(self) -> Column:
        return (
            expr(self.predicate) if isinstance(self.predicate, str) else self.predicate
        )

    def violated(self) -> Column:
        """Return a non-null condition that is true when the predicate is false or null."""
        return ~self.verdict().eqNullSafe(True)


def required(column: str) -> str:
    """Build a SQL predicate checking that the column is not null."""
    return f"isnotnull({column})"


def one_of(column: str, values: Iterable[str]) -> str:
    """Build a SQL predicate checking that the column equals one of `values`. False for null."""
    return f"({column} IN ({', '.join(map(_quote_sql_string, values))})) IS TRUE"


def matching(column: str, pattern: str) -> str:
    """Build a SQL predicate checking that the column matches a Java regular expression. False for null."""
    return f"rlike({column}, {_quote_sql_string(pattern)}) IS TRUE"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class RuleSet:
    """A collection of rules in declaration order. No method shuffles the input rows."""

    def __init__(self, *rules: Rule) -> None:
        names = [rule.name for rule in rules]
        if len(set(names)) < len(names):
            raise ValueError(f"rules need distinct names, not {names}")
        self._rules = dict(zip(names, rules))

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._rules.values())

    def __getitem__(self, name: str) -> Rule:
        return self._rules[name]

    def only(self, *actions: Action) -> RuleSet:
        """Return the rules whose action is one of `actions`."""
        return RuleSet(*(rule for rule in self if rule.action in actions))

    def judge(self, rows: DataFrame) -> DataFrame:
        """Evaluate the rules into the `RULE_RESULTS_COLUMN` array so that multiple outputs can reuse the results."""
        return rows.withColumn(
            RULE_RESULTS_COLUMN,
            array(*(rule.verdict() for rule in self)).cast("array<boolean>"),
        )

    def judged(self) -> RuleSet:
        """Return equivalent rules that read the results precomputed by `judge`."""
        return RuleSet(
            *(
                Rule(rule.name, f"{RULE_RESULTS_COLUMN}[{index}]", rule.action)
                for index, rule in enumerate(self)
            )
        )

    def passes(self) -> Column:
        """Return a non-null condition that is true when a row passes every fail and drop rule."""
        return self._admission().eqNullSafe(True)

    def violates(self, action: Action) -> Column:
        """Return a non-null condition that is true when a row violates any rule with this action."""
        return any_of(rule.violated() for rule in self.only(action))

    def failures(self, include_undecided: bool = False) -> dict[str, Column]:
        """Map each rule name to a condition that is true when a row fails that rule."""
        return {
            rule.name: rule.violated() if include_undecided else ~rule.verdict()
            for rule in self
        }

    def violation_counts(self) -> list[Column]:
        """Return one violation count aggregate per rule, aliased to the rule name."""
        return [count_if(rule.violated()).alias(rule.name) for rule in self]

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows that pass every fail and drop rule, using a plain filter to allow predicate pushdown."""
        return rows.filter(self._admission())

    def enforce(
        self, rows: DataFrame, observation: Observation | str | None = None
    ) -> DataFrame:
        """Filter like `keep`, but abort the job if a row violates a fail rule, even if it would be dropped.

        If `observation` is given (a name, for streaming), violations of every rule are counted in
        the same pass. Observing also stops downstream filters from being pushed below the fail rules.
        """
        if observation is not None:
            rows = rows.observe(observation, *self.violation_counts())
        # Use a single CASE expression so the optimizer cannot evaluate a drop rule before a fail rule.
        condition = self._admission()
        for rule in self.only(Action.FAIL):
            condition = when(
                rule.violated(), raise_error(f"a row violates fail rule {rule.name}")
            ).otherwise(condition)
        return rows.filter(condition)

    def quarantine(self, rows: DataFrame, include_undecided: bool = False) -> DataFrame:
        """Return the rows that fail any rule, regardless of action, with the rule names in `failed_rules`."""
        failures = self.failures(include_undecided)
        failed_rule_names = array(
            *(when(failed, name) for name, failed in failures.items())
        ).cast("array<string>")
        return rows.filter(any_of(failures.values())).withColumn(
            "failed_rules", array_compact(failed_rule_names)
        )

    def metrics(self, rows: DataFrame) -> DataFrame:
        """Return one row per rule with `rule`, `action`, `passed` and `failed`, even for empty input."""
        rule_metrics = [
            struct(
                lit(rule.name).alias("rule"),
                lit(rule.action.value).alias("action"),
                (count("*") - count_if(rule.violated())).alias("passed"),
                count_if(rule.violated()).alias("failed"),
            )
            for rule in self
        ]
        return rows.agg(array(*rule_metrics).alias("rules")).select(inline("rules"))

    def _admission(self) -> Column:
        return all_of(rule.verdict() for rule in self.only(Action.FAIL, Action.DROP))
