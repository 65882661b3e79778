"""A naive Bayes classifier that stores its model as a table.

The vocabulary of place and street names grows with the data. Storing the model as a table and scoring
with a join avoids the feature hashing and broadcast that an in-memory model would need.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    col,
    count_if,
    element_at,
    explode_outer,
    expr,
    lit,
)

# Added to every training row, so this feature's counts are the class frequencies.
_PRIOR_FEATURE = ""
# Weights are summed as integer multiples of this unit, so predictions do not depend on summation order.
_FIXED_POINT_UNIT = 1e-6


@dataclass(frozen=True)
class NaiveBayes:
    """Predicts one of `classes` from `features`, an array of strings. Ties go to the class listed first.

    A feature's weight is damped until its count is well above `smoothing`. `smoothing` is an
    expression over the `feature` column, so it can vary by feature type.
    """

    classes: Sequence[str]
    features: Column
    smoothing: Column

    def train(self, df: DataFrame, label_col: str) -> DataFrame:
        """Return the model: a table of per-class occurrence counts for each feature."""
        class_counts = array(
            *(count_if(col(label_col) == class_name) for class_name in self.classes)
        )
        exploded = df.select(
            label_col,
            explode_outer(array_append(self.features, _PRIOR_FEATURE)).alias("feature"),
        )
        by_feature = exploded.filter("feature IS NOT NULL").groupBy("feature")
        return by_feature.agg(
            class_counts.alias("counts"), F.count("*").alias("sightings")
        )

    def predict(
        self, model: DataFrame, df: DataFrame, id_cols: Sequence[str]
    ) -> DataFrame:
        """Return each row's `id_cols`, which must be a unique key, with a `prediction` and its probability `confidence`.

        Spark broadcasts a stored model only if it is small. Otherwise it shuffles by feature and
        splits skewed features across several tasks.
        """
        priors = self._priors(model)
        # Each weight is the log ratio of a class's probability given the feature to its prior. Unseen features add 0.
        weights = [
            f"floor(ln((counts[{i}] / {prior!r}D + smoothing) / (sightings + smoothing)) / {_FIXED_POINT_UNIT}) AS w{i}"
            for i, prior in enumerate(priors)
        ]
        scores = [
            f"coalesce(sum(w{i}), 0) * {_FIXED_POINT_UNIT} + ln({prior!r}D)"
            for i, prior in enumerate(priors)
        ]
        scored = (
            df.select(*id_cols, explode_outer(self.features).alias("feature"))
            .join(
                model.withColumn("smoothing", self.smoothing).selectExpr(
                    "feature", *weights
                ),
                "feature",
                "left",
            )
            .groupBy(*id_cols)
            .agg(expr(f"array({', '.join(scores)}) AS scores"))
        )
        return scored.withColumn("best", array_max("scores")).select(
            *id_cols,
            element_at(
                lit(list(self.classes)), expr("int(array_position(scores, best))")
            ).alias("prediction"),
            expr(
                "1 / aggregate(scores, 0D, (total, score) -> total + exp(score - best))"
            ).alias("confidence"),
        )

    def _priors(self, model: DataFrame) -> list[float]:
        prior_row = model.filter(col("feature") == _PRIOR_FEATURE).first()
        counts = (
            [count + 1 for count in prior_row.counts]
            if prior_row
            else [1] * len(self.classes)
        )
        return [count / sum(counts) for count in counts]
