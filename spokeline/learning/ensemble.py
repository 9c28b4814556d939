"""Fitted tree ensemble, with scoring and conversion to and from a node table for persistence and inspection."""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, posexplode

from spokeline.learning.binning import cast_to_doubles, to_feature_matrix
from spokeline.learning.trees import Tree
from spokeline.operators.grouping import aggregate

_NODE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "node_id": pa.int64(),
        "node_rows": pa.int64(),
        "residual_sum": pa.float64(),
        "feature_no": pa.int64(),
        "threshold": pa.float64(),
        "gain": pa.float64(),
        "leaf_value": pa.float64(),
    }
)


@dataclass(frozen=True)
class Ensemble:
    """Predicts ``base`` plus one leaf value per tree. Model size is bounded by the hyperparameters, not the data."""

    features: tuple[str, ...]
    base: float
    trees: tuple[Tree, ...]

    def prediction(self) -> Column:
        """Return the prediction column, which is null if any feature is null."""
        base, trees = self.base, self.trees

        @arrow_udf("double")
        def predict(*columns: pa.Array) -> pa.Array:
            matrix = to_feature_matrix(columns)
            return pa.array(
                sum((tree.predict(matrix) for tree in trees), base),
                mask=np.isnan(matrix).any(axis=0),
            )

        return predict(*cast_to_doubles(self.features))

    def learning_curve(self, df: DataFrame, label_col: str) -> DataFrame:
        """Compute the mean absolute error ``mae`` on ``df`` after each tree, in a single pass."""
        base, trees = self.base, self.trees

        def sum_absolute_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            num_rows, error_sums = 0, np.zeros(len(trees))
            for batch in batches:
                matrix = to_feature_matrix(batch.columns[1:])
                residuals = batch[0].to_numpy() - base
                num_rows += batch.num_rows
                for i, tree in enumerate(trees):
                    residuals -= tree.predict(matrix)
                    error_sums[i] += np.abs(residuals).sum()
            yield pa.record_batch(
                {
                    "tree_id": range(1, len(trees) + 1),
                    "n": [num_rows] * len(trees),
                    "error": error_sums,
                }
            )

        labelled_df = df.select(cast_to_doubles([label_col, *self.features]))
        partial_sums_df = labelled_df.mapInArrow(
            sum_absolute_errors, "tree_id long, n long, error double"
        )
        return aggregate(
            partial_sums_df, ["tree_id"], "try_divide(sum(error), sum(n)) AS mae"
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. Splits set ``feature_no``, ``threshold`` and ``gain``; leaves set ``leaf_value``."""
        records = [
            {"tree_id": tree_id, **node}
            for tree_id, tree in enumerate(self.trees, 1)
            for node in tree.to_nodes()
        ]
        return spark.createDataFrame(pa.Table.from_pylist(records, _NODE_SCHEMA))

    @classmethod
    def from_nodes(
        cls, nodes_df: DataFrame, features: Sequence[str], base: float
    ) -> "Ensemble":
        """Rebuild an ensemble from the output of :meth:`nodes`."""
        by_tree = itertools.groupby(
            nodes_df.toArrow().sort_by("tree_id").to_pylist(),
            lambda node: node["tree_id"],
        )
        return cls(
            tuple(features),
            base,
            tuple(Tree.from_nodes(list(records)) for _, records in by_tree),
        )

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's weight (split count), gain (mean squared-error reduction) and cover (mean row count)."""
        features_df = spark.range(1).select(
            posexplode(lit(list(self.features))).alias("feature_no", "feature")
        )
        return aggregate(
            features_df.join(self.nodes(spark), "feature_no", "left"),
            ["feature"],
            "count(gain) AS importance_weight",
            "coalesce(avg(gain), 0) AS importance_gain",
            "coalesce(avg(node_rows), 0) AS importance_cover",
        )
