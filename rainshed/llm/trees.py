"""Tree ensembles trained with Spark ML and evaluated as column expressions.

As an expression, a model can score the candidates of a document within that document's row.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, coalesce, col, lit, sequence, when

from rainshed.functions.literals import collection_literal
from rainshed.llm.spans import let

_NODES_DDL = (
    "array<struct<feature int, threshold double, low int, high int, value double>>"
)
_SPLIT_OR_LEAF = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive ensemble of decision trees, stored as JSON-serializable data.

    A node branches to ``low`` if its ``feature`` is at most ``threshold``, else to ``high``. A leaf
    has a ``value`` and points to itself. An empty ensemble evaluates to 0.
    """

    nodes: list[dict]
    roots: list[int]
    depth: int

    def evaluate(self, features: Column) -> Column:
        """Return the sum of the trees' predictions for a feature array."""
        nodes = collection_literal(self.nodes, _NODES_DDL)
        levels = sequence(lit(1), lit(self.depth))

        def sum_predictions(values: Column) -> Column:
            def descend(index: Column, _level: Column) -> Column:
                is_low = values[nodes[index]["feature"]] <= nodes[index]["threshold"]
                return when(is_low, nodes[index]["low"]).otherwise(nodes[index]["high"])

            return aggregate(
                collection_literal(self.roots, "array<int>"),
                lit(0.0),
                lambda acc, root: acc
                + nodes[aggregate(levels, root, descend)]["value"],
            )

        return let(features, sum_predictions)


def feature_array(*features: Column) -> Column:
    """Combine numeric and boolean columns into an array of doubles, replacing nulls with 0."""
    return array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))


def fit_forest(train_df: DataFrame, trees: int, depth: int, seed: int) -> TreeEnsemble:
    """Fit a random forest on ``features`` and a boolean ``label``.

    The ensemble evaluates to the fraction of trees that vote for the positive class.
    """
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.4", seed=seed
    )
    return _fit_ensemble(forest, train_df, scale=1 / trees)


def fit_boosted_trees(
    train_df: DataFrame, trees: int, depth: int, seed: int
) -> TreeEnsemble:
    """Fit gradient-boosted trees on ``features`` and a boolean ``label`` to predict log-odds."""
    gbt = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=3, seed=seed
    )
    return _fit_ensemble(gbt, train_df, scale=2)


def _fit_ensemble(
    estimator: RandomForestClassifier | GBTClassifier, train_df: DataFrame, scale: float
) -> TreeEnsemble:
    nodes, roots = [], []
    if not train_df.isEmpty():
        model = estimator.fit(
            train_df.select(
                array_to_vector("features").alias("features"),
                col("label").cast("double"),
            )
        )
        for tree, weight in zip(model.trees, model.treeWeights):
            preorder = _SPLIT_OR_LEAF.finditer(tree.toDebugString)
            roots.append(_add_tree(nodes, preorder, scale * weight))
    return TreeEnsemble(nodes, roots, estimator.getMaxDepth())


def _add_tree(nodes: list[dict], preorder: Iterator[re.Match], weight: float) -> int:
    """Parse the next subtree of Spark's debug string into ``nodes`` and return its root index."""
    feature, threshold, value = next(preorder).groups()
    index = len(nodes)
    node = {"feature": 0, "threshold": 0.0, "low": index, "high": index}
    nodes.append(node)
    if value is None:
        low = _add_tree(nodes, preorder, weight)
        high = _add_tree(nodes, preorder, weight)
        node.update(
            feature=int(feature), threshold=float(threshold), low=low, high=high
        )
    else:
        node["value"] = weight * float(value)
    return index
