"""Train a random forest with Spark and compile it to a single SQL expression that needs no model at run time."""

import re
from collections.abc import Iterator

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def fit_forest(
    examples: DataFrame, num_trees: int, max_depth: int, seed: int = 0
) -> str:
    """Fit a forest and return SQL for the probability that `label` is true, given a `features` array of doubles.

    Regression trees are trained on 0/1 labels. This selects the same splits as Gini impurity, but each leaf
    predicts the fraction of positive labels instead of a class vote.
    """
    regressor = RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, seed=seed, minInstancesPerNode=2
    )
    train_data = examples.select(
        array_to_vector(col("features")).alias("features"), col("label").cast("double")
    )
    tree_dumps = (
        tree.toDebugString.splitlines()[1:] for tree in regressor.fit(train_data).trees
    )
    trees_sql = ", ".join(_parse_subtree(iter(lines)) for lines in tree_dumps)
    return f"aggregate(array({trees_sql}), 0D, (total, vote) -> total + vote) / {num_trees}"


def _parse_subtree(lines: Iterator[str]) -> str:
    """Parse one subtree of `toDebugString` output into SQL. A split is `If`, left subtree, `Else`, right subtree."""
    line = next(lines)
    split = _SPLIT_PATTERN.search(line)
    if not split:
        return f"{float(line.partition('Predict:')[2])}D"
    left_sql = _parse_subtree(lines)
    next(lines)
    return f"if(features[{split[1]}] <= {float(split[2])}D, {left_sql}, {_parse_subtree(lines)})"
