import pytest
from pyspark.errors import PySparkException

from cupel.functions.checks import is_email
from cupel.operators.quality import (
    Action,
    QualityAudit,
    Rule,
    RuleViolation,
    enforce,
    rule_counts,
    split,
)
from tests.compare import assert_same_frames, collect_rows, collect_values
from tests.made_up import make_df

POSITIVE_RULE = Rule("positive", "n > 0", Action.DROP)
EVEN_RULE = Rule("even", "n % 2 = 0", Action.WARN)
SMALL_RULE = Rule("small", "abs(n) < 10", Action.FAIL)


@pytest.fixture
def numbers(spark):
    return lambda *values: make_df(
        spark, {"n": "int"}, [(value,) for value in values]
    ).repartition(2)


def test_warn_keeps_and_drop_removes_invalid_rows_including_nulls(numbers):
    assert collect_values(enforce(numbers(None, -2, 1, 2), [EVEN_RULE]), "n") == [
        None,
        -2,
        1,
        2,
    ]
    assert collect_values(
        enforce(numbers(None, -2, 1, 2), [EVEN_RULE, POSITIVE_RULE]), "n"
    ) == [1, 2]


@pytest.mark.parametrize("bad", [50, -50, None])
def test_fail_rule_raises_on_count_even_for_dropped_rows(numbers, bad):
    assert enforce(numbers(1, -1), [POSITIVE_RULE, SMALL_RULE]).count() == 1
    with pytest.raises(PySparkException, match="violates rule small"):
        enforce(numbers(1, bad), [POSITIVE_RULE, SMALL_RULE]).count()


def test_split_preserves_all_rows_and_lists_all_violated_rules(numbers):
    valid_df, rejected_df = split(
        numbers(None, -2, -1, -1, 1, 2), [POSITIVE_RULE, EVEN_RULE]
    )
    assert collect_values(valid_df, "n") == [1, 2]
    both_rules = ["positive", "even"]
    assert collect_rows(rejected_df) == [
        (None, both_rules),
        (-2, ["positive"]),
        (-1, both_rules),
        (-1, both_rules),
    ]


def test_each_rule_is_evaluated_on_all_input_rows(numbers):
    counts_df = rule_counts(
        numbers(None, -2, 1, 2, 2), [POSITIVE_RULE, EVEN_RULE, SMALL_RULE]
    )
    assert collect_rows(counts_df) == [
        ("even", "warn", 3, 2),
        ("positive", "drop", 3, 2),
        ("small", "fail", 4, 1),
    ]


@pytest.mark.parametrize("values", [(), (-1, -2), (-2, 1, 2, 3)])
def test_audit_collects_rule_counts_during_write(spark, warehouse, numbers, values):
    rules = [POSITIVE_RULE, EVEN_RULE, SMALL_RULE]
    audit = QualityAudit(rules)
    warehouse["numbers"].overwrite(audit.watch(numbers(*values)), check=audit.verify)
    assert_same_frames(audit.counts(spark), rule_counts(numbers(*values), rules))
    assert collect_values(warehouse["numbers"].read(), "n") == [
        value for value in values if value > 0
    ]


def test_audit_counts_all_violations_and_blocks_publish(warehouse, numbers):
    audit = QualityAudit([POSITIVE_RULE, SMALL_RULE])
    with pytest.raises(RuleViolation, match="3 row.* small") as exc_info:
        warehouse["numbers"].overwrite(
            audit.watch(numbers(1, 50, -50, None)), check=audit.verify
        )
    assert exc_info.value.violations == {"small": 3}
    assert not warehouse["numbers"].exists()


def test_audit_logs_violated_rules(warehouse, numbers, caplog):
    audit = QualityAudit([POSITIVE_RULE, EVEN_RULE])
    warehouse["numbers"].overwrite(audit.watch(numbers(1, 2, 3)), check=audit.verify)
    warnings = [
        record.getMessage()
        for record in caplog.records
        if record.levelname == "WARNING"
    ]
    assert warnings == ["2 row(s) break the warn rule even"]


def test_is_email_requires_full_match(spark):
    # All of these addresses are synthetic.
    valid = ["A.b_c%d+e-f@g-h.i.example", "a@b.test"]
    malformed = ["a@btest", "a@b.t", "a@b.t|st", "a@b\\.test", "é@b.test", "a@@b.test"]
    invalid = [None, "", "a@b.test\n", " a@b.test", *malformed]
    emails_df = make_df(
        spark, {"email": "string"}, [(email,) for email in valid + invalid]
    )
    assert collect_values(emails_df.filter(is_email("email")), "email") == valid
