"""Named row-level data quality rules with warn, drop or fail actions.

A condition that evaluates to null counts as a violation. All rules in a set are evaluated on the same
rows: a row dropped by one rule is still counted by the others and can still fail the refresh.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, array_compact, expr, raise_error, when

from cupel.functions.frames import create_small_df
from cupel.functions.sql_text import literal

FAILED_RULES = "failed_rules"

_log = logging.getLogger(__name__)


class Action(StrEnum):
    """How to handle a row that violates a rule: keep and count it, drop it, or fail the refresh."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A SQL `condition` that rows should satisfy, and the action to take on violation."""

    name: str
    condition: str
    action: Action = Action.WARN

    @property
    def broken(self) -> str:
        """SQL predicate matching rows that violate the rule. Never evaluates to null."""
        return f"({self.condition}) IS NOT TRUE"


class RuleViolation(Exception):
    """Raised when rows violate a fail rule. `violations` maps rule names to failed row counts."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            "; ".join(
                f"{count} row(s) violate rule {name}"
                for name, count in violations.items()
            )
        )
        self.violations = dict(violations)


def build_keep_condition(rules: Sequence[Rule]) -> Column:
    """Return true for rows passing all drop rules, else false or null. Not null-safe, to allow predicate pushdown."""
    return expr(
        " AND ".join(
            f"({rule.condition})" for rule in rules if rule.action == Action.DROP
        )
        or "true"
    )


def violates_fail_rule(rules: Sequence[Rule]) -> Column:
    """Return true for rows that violate any fail rule, else false."""
    return expr(
        " OR ".join(rule.broken for rule in rules if rule.action == Action.FAIL)
        or "false"
    )


def enforce(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the rules in a batch or streaming plan; the first violation of a fail rule aborts the job.

    Use `QualityAudit` to count violations as well.
    """
    predicate = build_keep_condition(rules)
    for rule in reversed(rules):
        if rule.action == Action.FAIL:
            # Raising from the filter keeps the check in the plan; an unused column would be pruned.
            error_expr = raise_error(f"a row violates rule {rule.name}")
            predicate = when(expr(rule.broken), error_expr).otherwise(predicate)
    return rows.filter(predicate)


def with_failed_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add an array column naming the rules each row violates, in the order of `rules`."""
    failed_rule_names = array(*(when(expr(rule.broken), rule.name) for rule in rules))
    return rows.withColumn(FAILED_RULES, array_compact(failed_rule_names))


def split(rows: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split into rows that pass all drop rules and rejected rows annotated with their failed rules."""
    keep_condition = build_keep_condition(rules)
    return rows.filter(keep_condition), with_failed_rules(
        rows.filter(~keep_condition.eqNullSafe(True)), rules
    )


def rule_counts(
    rows: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count passed and failed rows per rule and `by` group, evaluating all rules in a single pass."""
    rule_structs = ", ".join(
        f"struct({literal(rule.name)} AS rule_name, '{rule.action}' AS rule_action,"
        f" judged - failed_{index} AS passed, failed_{index} AS failed)"
        for index, rule in enumerate(rules)
    )
    return (
        rows.groupBy(*by)
        .agg(*_rule_count_exprs(rules))
        .select(*by, expr(f"inline(array({rule_structs}))"))
    )


def _rule_count_exprs(rules: Sequence[Rule]) -> list[Column]:
    failure_counts = [
        expr(f"count_if({rule.broken}) AS failed_{index}")
        for index, rule in enumerate(rules)
    ]
    return [expr("count(*) AS judged"), *failure_counts]


class QualityAudit:
    """Counts violations during a single write, so validating a table needs no second pass.

        audit = QualityAudit(rules)
        table.overwrite(audit.watch(rows), check=audit.verify)

    Call `watch` after the plan's last shuffle: Spark counts each task of the final stage once, while
    an earlier stage is double-counted if it is recomputed after an executor is lost.
    """

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Observe rule metrics on all of `rows` and return those that pass the drop rules."""
        return rows.observe(self._observation, *_rule_count_exprs(self.rules)).filter(
            build_keep_condition(self.rules)
        )

    def verify(self) -> None:
        """Log every violated rule and raise `RuleViolation` if any is a fail rule. Call after the write."""
        violations = [result for result in self._lines if result["failed"]]
        for result in violations:
            _log.warning(
                "%(failed)d row(s) break the %(rule_action)s rule %(rule_name)s", result
            )
        if fatal := {
            result["rule_name"]: result["failed"]
            for result in violations
            if result["rule_action"] == Action.FAIL
        }:
            raise RuleViolation(fatal)

    def counts(self, spark: SparkSession) -> DataFrame:
        """Return the observed counts in the format of `rule_counts`. Call after the write."""
        return create_small_df(
            spark,
            self._lines,
            "rule_name string, rule_action string, passed bigint, failed bigint",
        )

    @cached_property
    def _lines(self) -> list[dict]:
        metrics = self._observation.get
        failure_counts = [
            metrics[f"failed_{index}"] for index in range(len(self.rules))
        ]
        return [
            {
                "rule_name": rule.name,
                "rule_action": rule.action,
                "passed": metrics["judged"] - failed,
                "failed": failed,
            }
            for rule, failed in zip(self.rules, failure_counts)
        ]
