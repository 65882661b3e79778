"""Predict the country from city and address for rows that bronze drops because their country is missing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    right,
    trim,
    when,
)

from cupel.functions.checks import COUNTRIES
from cupel.operators.naive_bayes import NaiveBayes
from cupel.plans import country
from cupel.sources.tables import Table

# One observation of a city strongly predicts its country. Street names recur across countries, so words
# need heavier smoothing.
_CITY_SMOOTHING = 0.3
_WORD_SMOOTHING = 20
_CITY_SUFFIX_LENGTH = 3


def build_country_classifier() -> NaiveBayes:
    """Build a naive Bayes classifier using the exact city name, its suffix and the address words as features."""
    address_words = regexp_extract_all(
        lower(coalesce("address", lit(""))), lit(r"\p{L}+"), 0
    )
    city_suffix = right(lower(trim("city")), lit(_CITY_SUFFIX_LENGTH))
    city_features = array(
        concat(lit("city:"), "city"), concat(lit("ending:"), city_suffix)
    )
    smoothing = when(col("feature").startswith("city:"), _CITY_SMOOTHING).otherwise(
        _WORD_SMOOTHING
    )
    return NaiveBayes(
        sorted(COUNTRIES),
        concat(city_features, array_distinct(address_words)),
        smoothing,
    )


def label_records(feed_df: DataFrame, test_start_date: date) -> DataFrame:
    """Return deduplicated records with `known_country` and a `row_role` of train, test or missing.

    Records with an unsupported country have no role and are dropped.
    """
    role = (
        when(col("country").isNull(), "missing")
        .when(col("country_valid") & (col("delivered_on") < test_start_date), "train")
        .when(col("country_valid"), "test")
    )
    records_df = country.with_validity_flags(feed_df).select(
        "record_id",
        role.alias("row_role"),
        col("country").alias("known_country"),
        "city",
        "address",
    )
    return records_df.filter("row_role IS NOT NULL").distinct()


def predict_countries(
    model_table: Table, feed_df: DataFrame, test_start_date: date
) -> DataFrame:
    """Train on loads before `test_start_date`, save the model, and score the remaining records.

    Later labeled records form a holdout set for measuring prediction accuracy.
    """
    classifier = build_country_classifier()
    records_df = label_records(feed_df, test_start_date)
    model_table.overwrite(
        classifier.train(records_df.filter("row_role = 'train'"), "known_country")
    )
    id_columns = ["record_id", "row_role", "known_country"]
    scored_df = classifier.predict(
        model_table.read(), records_df.filter("row_role != 'train'"), id_columns
    )
    return scored_df.withColumnRenamed("prediction", "predicted_country")
