"""Reject documents whose perplexity far exceeds that of trusted text, under a language model trained on that text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, exp, lit, log, pmod, xxhash64

from cupel.functions.frames import broadcast_if_small, create_small_df
from cupel.llm import ngram_model
from cupel.llm.joins import exclude_by_ids
from cupel.llm.ngram_model import NgramModel
from cupel.session import materialize

QUANTILE = 0.99
TOLERANCE = 2.0
# In nats; roughly the extra log loss of two out-of-vocabulary words compared with typical words.
ALLOWANCE = 16.0
HOLD_OUT_ONE_IN = 5

# Histogram bins per unit of log perplexity. Quantiles use all rows and are exact up to this resolution.
_HISTOGRAM_RESOLUTION = 100


@dataclass(frozen=True)
class QualityClassifier:
    """An n-gram model and its baseline `usual`: the perplexity `quantile` of held-out trusted text for each `lang`."""

    model: NgramModel
    quantile: float
    usual: DataFrame


def fit(
    trusted: DataFrame,
    quantile: float = QUANTILE,
    hold_out_one_in: int = HOLD_OUT_ONE_IN,
) -> QualityClassifier:
    """Fit a classifier using all rows (`text`, `lang`) of `trusted`.

    Perplexity is biased low on training data, so one in `hold_out_one_in` texts is held out for the quantiles. The
    split is by text hash, so duplicates land in the same split and count once toward a quantile.
    """
    hashed = trusted.select(xxhash64("text").alias("doc_id"), "text", "lang")
    is_held_out = pmod("doc_id", lit(hold_out_one_in)) == 0
    model = ngram_model.train(hashed.filter(~is_held_out))
    held_out = hashed.filter(is_held_out)
    perplexities = ngram_model.compute_perplexities(held_out, model, passes=1)
    scored = held_out.select("doc_id", "lang").distinct().join(perplexities, "doc_id")
    return QualityClassifier(
        model,
        quantile,
        materialize(compute_language_quantiles(scored, quantile), "quantiles"),
    )


def save(classifier: QualityClassifier, folder: str) -> None:
    """Write a classifier to a new folder."""
    ngram_model.save(classifier.model, folder)
    classifier.usual.write.parquet(f"{folder}/usual")
    settings = create_small_df(
        classifier.usual.sparkSession,
        [{"quantile": classifier.quantile}],
        "quantile double",
    )
    settings.write.parquet(f"{folder}/settings")


def load(spark: SparkSession, folder: str) -> QualityClassifier:
    quantile = spark.read.parquet(f"{folder}/settings").first().quantile
    return QualityClassifier(
        ngram_model.load(spark, folder), quantile, spark.read.parquet(f"{folder}/usual")
    )


def classify(
    docs: DataFrame,
    classifier: QualityClassifier,
    tolerance: float = TOLERANCE,
    allowance: float = ALLOWANCE,
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_words`, `perplexity`, `threshold` and a `kept` flag for each row of `docs`.

    A language's threshold is `tolerance` times its quantile on trusted text, so very little of a clean corpus is
    rejected. A language with no trusted text falls back to its quantile in `docs`; null counts as a separate language.
    Each text gets an extra `allowance` of total log loss, so a single name or number cannot fail a short text.

    A document exactly at its threshold is kept. Text with no words has no perplexity and is rejected. A row with a
    null id cannot be scored and is kept. Rows with the same id get the same perplexity.
    """
    perplexities = ngram_model.compute_perplexities(docs, classifier.model)
    scored = materialize(
        docs.select("doc_id", "lang").join(perplexities, "doc_id", "left"),
        "perplexities",
    )
    fallback = compute_language_quantiles(
        scored, classifier.quantile
    ).withColumnRenamed("usual", "own")
    by_lang = classifier.usual.unionByName(fallback, allowMissingColumns=True).groupBy(
        col("lang").alias("language")
    )
    threshold = coalesce(F.max("usual"), F.max("own")) * tolerance
    thresholds = broadcast_if_small(
        materialize(by_lang.agg(threshold.alias("threshold")), "thresholds")
    )
    is_kept = coalesce(col("perplexity") <= col("threshold"), col("doc_id").isNull())
    with_thresholds = scored.join(
        thresholds, col("lang").eqNullSafe(col("language")), "left"
    )
    adjusted = with_thresholds.withColumn(
        "threshold", col("threshold") * exp(allowance / (col("n_words") + 1))
    )
    return adjusted.select(
        "doc_id", "lang", "n_words", "perplexity", "threshold", is_kept.alias("kept")
    )


def filter_by_perplexity(
    docs: DataFrame, classifier: QualityClassifier, tolerance: float = TOLERANCE
) -> DataFrame:
    """Drop the rows of `docs` whose id is rejected by `classify`, preserving all columns."""
    return exclude_by_ids(
        docs,
        materialize(
            classify(docs, classifier, tolerance).filter("NOT kept"), "rejected"
        ),
    )


def compute_language_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute the `quantile` of `perplexity` for each `lang` as `usual`, rounded up by at most about 1%.

    Each task pre-aggregates its rows into a histogram, so skew between languages is not a problem.
    """
    bin_index = ceil(log("perplexity") * _HISTOGRAM_RESOLUTION).alias("step")
    histogram = (
        scored.filter("perplexity IS NOT NULL").groupBy("lang", bin_index).count()
    )
    lang_window = Window.partitionBy("lang")
    reaches_quantile = (
        F.sum("count").over(lang_window.orderBy("step"))
        >= F.sum("count").over(lang_window) * quantile
    )
    upper_bins = histogram.withColumn("reached", reaches_quantile).filter("reached")
    return upper_bins.groupBy("lang").agg(
        exp(F.min("step") / _HISTOGRAM_RESOLUTION).alias("usual")
    )
