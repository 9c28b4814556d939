"""Log trip duration model that bundles the categorical encoding with the gradient-boosted trees."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from spokeline.errors import MissingInputError
from spokeline.execution import checkpoint, run_concurrently
from spokeline.files import Location
from spokeline.learning.binning import training_set
from spokeline.learning.boosting import BoostingParams, fit_boosted_trees
from spokeline.learning.encoding import CategoryCodes
from spokeline.learning.ensemble import Ensemble
from spokeline.schemas import LABEL_COLUMN, MODEL_FEATURES, PREDICTION_COLUMN


def _list_versions(model_dir: Location) -> list[int]:
    return [int(name) for name in model_dir.children() if name.isdigit()]


@dataclass(frozen=True)
class DurationModel:
    """Predicts trip duration in log seconds from the 19 model features. Create with :meth:`fit` or :meth:`load`."""

    params: BoostingParams
    codes: CategoryCodes
    ensemble: Ensemble

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        params: BoostingParams = BoostingParams(),
        codes: CategoryCodes | None = None,
    ) -> "DurationModel":
        """Fit the model on all rows of ``train``, learning the category codes unless ``codes`` is given."""
        return cls.fit_stored(
            checkpoint(train.selectExpr(LABEL_COLUMN, *MODEL_FEATURES)), params, codes
        )

    @classmethod
    def fit_stored(
        cls,
        train: DataFrame,
        params: BoostingParams = BoostingParams(),
        codes: CategoryCodes | None = None,
    ) -> "DurationModel":
        """Like :meth:`fit`, but skip the checkpoint. Use for file-backed data that can be scanned repeatedly."""
        train = train.selectExpr(LABEL_COLUMN, *MODEL_FEATURES)
        codes = codes or CategoryCodes.learn(train)
        features = codes.names(MODEL_FEATURES)
        with training_set(
            codes.apply(train), features, LABEL_COLUMN, params.max_bins, codes.sizes()
        ) as training:
            return cls(params, codes, fit_boosted_trees(training, params))

    @property
    def train_mean(self) -> float:
        """The mean training label, used as the ensemble's base prediction."""
        return self.ensemble.base

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_log_duration``, which is null if any feature is null and finite for unseen zones."""
        scored_df = self.codes.apply(rows).withColumn(
            PREDICTION_COLUMN, self.ensemble.prediction()
        )
        return scored_df.drop(*self.codes.names(list(self.codes.unseen)))

    def learning_curve(self, rows: DataFrame) -> DataFrame:
        """Return the mean absolute error ``mae`` after each ``tree_id``. ``rows`` must be labelled and have no nulls."""
        return self.ensemble.learning_curve(self.codes.apply(rows), LABEL_COLUMN)

    def leaves(self) -> DataFrame:
        """Return each leaf's training row count, residual sum before its tree was added, and value."""
        columns = (
            "tree_id",
            "node_id AS leaf_id",
            "node_rows AS leaf_rows",
            "residual_sum",
            "leaf_value",
        )
        return (
            self.ensemble.nodes(self._spark)
            .filter("leaf_value IS NOT NULL")
            .selectExpr(*columns)
        )

    def feature_importance(self) -> DataFrame:
        """Return importance scores for each of the 19 features. Unused features score zero."""
        original_names = dict(zip(self.ensemble.features, MODEL_FEATURES))
        return self.ensemble.feature_importance(self._spark).replace(
            original_names, subset=["feature"]
        )

    def save(self, path: str) -> None:
        """Save the model as a new numbered version under ``path``, committed by writing a completion marker.

        An interrupted save leaves the previous version active, and running scoring jobs keep the files they loaded.
        """
        model_dir = Location(self._spark, path)
        version_dir = model_dir / str(max(_list_versions(model_dir), default=0) + 1)
        run_concurrently(
            self._spark,
            lambda: self.codes.save((version_dir / "codes").path),
            lambda: self.ensemble.nodes(self._spark).write.parquet(
                (version_dir / "nodes").path
            ),
        )
        metadata = {
            "params": asdict(self.params),
            "features": self.ensemble.features,
            "base": self.ensemble.base,
        }
        (version_dir / "model.json").write_text(json.dumps(metadata, indent=2))
        (version_dir / "complete").write_text()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DurationModel":
        """Load the latest complete model version from ``path``."""
        model_dir = Location(spark, path)
        version_dirs = (
            model_dir / str(version)
            for version in sorted(_list_versions(model_dir), reverse=True)
        )
        version_dir = next(
            (
                version_dir
                for version_dir in version_dirs
                if (version_dir / "complete").exists()
            ),
            None,
        )
        if version_dir is None:
            raise MissingInputError(f"model {path}", "train")
        metadata = json.loads((version_dir / "model.json").read_text())
        nodes_df = spark.read.parquet((version_dir / "nodes").path)
        return cls(
            BoostingParams(**metadata["params"]),
            CategoryCodes.load(spark, (version_dir / "codes").path),
            Ensemble.from_nodes(nodes_df, metadata["features"], metadata["base"]),
        )

    @property
    def _spark(self) -> SparkSession:
        return self.codes.table.sparkSession
