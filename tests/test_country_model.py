from collections import Counter, defaultdict

import pytest

from cupel.functions.checks import COUNTRIES
from cupel.jobs.country_model import predict_countries
from cupel.queries import country_quality
from tests.compare import connect_duckdb, collect_rows
from tests.made_up import country_feed, country_row, day

TRAINING_ROWS = [
    *(
        country_row(n, country=" de ", city="Ulmbach", address=f"Eichweg {n}")
        for n in range(40)
    ),
    *(
        country_row(n, country="US", city="Elmton", address=f"{n} Oak Street")
        for n in range(40, 100)
    ),
]


def get_most_common_label(label_counts: Counter) -> str:
    return min(label_counts, key=lambda label: (-label_counts[label], label))


def test_holdout_accuracy_meets_per_city_majority_baseline(spark, medium_dir):
    with connect_duckdb(medium_dir) as connection:
        sql = "SELECT DISTINCT record_id, upper(trim(country, ' ')), city, delivered_on FROM country_feed"
        records = connection.execute(sql).fetchall()
    counts_by_city = defaultdict(Counter)
    overall_counts = Counter()
    holdout = {}
    for record_id, label, city, delivered_on in records:
        if label in COUNTRIES and delivered_on < country_quality.MODEL_TEST_START_DATE:
            counts_by_city[city][label] += city is not None
            overall_counts[label] += 1
        elif label in COUNTRIES:
            holdout[record_id] = (label, city)
    baseline_correct = sum(
        label == get_most_common_label(+counts_by_city[city] or overall_counts)
        for label, city in holdout.values()
    )

    predictions = country_quality.missing_country_model(spark, medium_dir).collect()
    expected = [(record_id, "test", label) for record_id, (label, _) in holdout.items()]
    expected += [
        (record_id, "missing", None)
        for record_id, label, *_ in records
        if label is None
    ]
    assert sorted(row[:3] for row in predictions) == sorted(expected)
    assert all(
        row.predicted_country in COUNTRIES and 0 <= row.confidence <= 1
        for row in predictions
    )
    assert (
        sum(row.predicted_country == row.known_country for row in predictions)
        >= baseline_correct
    )


def test_predicts_from_city_or_address_alone_without_test_label_leakage(
    spark, warehouse
):
    non_training_rows = [
        country_row(100, country=None, city="Ulmbach", address=None),
        country_row(101, country=None, city=None, address="Eichweg 900"),
        *[country_row(102, country=None, city=None, address=None)] * 2,
        country_row(103, on=9, country="FR", city="Tor", address="rue Haute"),
        country_row(104, on=9, country="XX"),
    ]
    predictions_df = predict_countries(
        warehouse["model"],
        country_feed(spark, *TRAINING_ROWS, *non_training_rows),
        day(5),
    )
    assert collect_rows(predictions_df, "record_id", "predicted_country") == [
        (100, "DE"),
        (101, "DE"),
        (102, "US"),
        (103, "US"),
    ]


def test_empty_training_set_yields_uniform_probabilities(spark, warehouse):
    predictions_df = predict_countries(
        warehouse["model"], country_feed(spark, country_row(1, country=None)), day(5)
    )
    assert collect_rows(predictions_df, "predicted_country", "confidence") == [
        ("AU", pytest.approx(1 / 8))
    ]
