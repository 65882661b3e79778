from cupel.plans import state
from tests.compare import collect_rows, collect_values
from tests.made_up import day, state_feed, state_row

ROWS = [
    state_row(1, None),
    state_row(2, "A", email=" ola@brin.test"),
    *[state_row(4, "A", first_name=" Ola ")] * 2,
    state_row(3, "A", on=1, status="ACTIVE"),
    state_row(5, "B", phone="555-01999"),
    state_row(6, "B", on=1),
    state_row(7, "C", on=1, phone=None),
]


def test_silver_uses_only_first_record_per_account(spark):
    silver_df = state.build_silver(state.bronze(state_feed(spark, *ROWS)))
    assert collect_rows(silver_df, "record_id", "first_name", "email") == [
        (4, "Ola", "OLA@BRIN.TEST")
    ]


def test_quarantine_includes_later_records_but_excludes_short_phone_numbers(spark):
    assert collect_values(
        state.build_quarantine(state.bronze(state_feed(spark, *ROWS))), "record_id"
    ) == [3, 7]


def test_reconciliation_accounts_for_every_row(spark):
    assert collect_rows(state.reconcile_loads(state_feed(spark, *ROWS))) == [
        (day(0), 5, 2, 3, 1, 1, 1, 0, 1),
        (day(1), 3, 0, 3, 2, 1, 0, 2, 0),
    ]


def test_history_start_date_defaults_to_current_timestamp(spark):
    history_df = state.history(
        state.build_silver(state.bronze(state_feed(spark, *ROWS)))
    )
    assert (
        dict(history_df.dtypes)["effective_start_date"]
        == dict(history_df.dtypes)["effective_end_date"]
        == "timestamp"
    )
    is_new_current_version = (
        "effective_start_date = now() AND effective_end_date IS NULL AND is_current"
    )
    assert history_df.filter(is_new_current_version).count() == 1
