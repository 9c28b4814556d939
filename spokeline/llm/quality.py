"""An interpretable document quality classifier backed by additive lookup tables."""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spokeline.execution import materialize
from spokeline.files import Location
from spokeline.llm.additive_model import AdditiveModel
from spokeline.llm.blocks import map_texts
from spokeline.llm.joins import broadcast_if_small
from spokeline.llm.sampling import bounded_sample
from spokeline.llm.text_statistics import FEATURES, compute_text_features
from spokeline.operators.grouping import aggregate


@dataclass(frozen=True)
class QualityClassifier:
    """An additive model over the ``text_statistics`` features. Scores depend only on the text."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_documents: int = 30_000
    ) -> "QualityClassifier":
        """Train deterministically on the documents whose ``quality`` in ``labels`` is 0 or 1.

        Samples at most ``max_documents`` labels by a hash of ``doc_id``. Rows are deduplicated, and conflicting
        labels resolve to the minimum. With no labelled documents, every score is 0.5.
        """
        valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        valid_labels = aggregate(
            valid_labels, ["doc_id"], "int(min(quality)) AS quality"
        )
        sample = materialize(bounded_sample(valid_labels, "doc_id", max_documents))
        train_df = docs.select("doc_id", "text").join(
            broadcast_if_small(sample), "doc_id"
        )
        train_df = train_df.withColumn(
            "features", map_texts(lambda: _extract_feature_lists, "array<double>")
        )
        rows = (
            aggregate(train_df, ["doc_id", "quality"], "min(features) AS features")
            .toArrow()
            .sort_by("doc_id")
        )
        features = (
            rows["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        return cls(AdditiveModel.fit(features, rows["quality"].to_numpy()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file for reuse on unlabelled corpora."""
        payload = vars(self.model) | {
            "features": FEATURES,
            "tables": list(self.model.tables.items()),
        }
        Location(spark, path).write_text(json.dumps(payload, default=np.ndarray.tolist))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """The model that :meth:`save` wrote. One that was fitted on other measures is an error."""
        payload = json.loads(Location(spark, path).read_text())
        if tuple(payload["features"]) != FEATURES:
            raise ValueError(
                f"the model in {path} was fitted on other measures: {payload['features']}"
            )
        tables = {tuple(term): np.array(table) for term, table in payload["tables"]}
        return cls(
            AdditiveModel(np.array(payload["edges"]), payload["intercept"], tables)
        )

    def with_quality(self, docs: DataFrame) -> DataFrame:
        """Add ``quality_score``, the probability of label 1 given the full text. Null text is treated as empty."""
        model = self.model

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(compute_text_features(texts)))

        return docs.withColumn(
            "quality_score", map_texts(lambda: score_batch, "double")
        )

    def effects(self) -> dict[tuple[str, ...], np.ndarray]:
        """Return the per-bin log-odds contributions of each feature and selected interaction, keyed by name."""
        return {
            tuple(FEATURES[feature] for feature in term): table
            for term, table in self.model.tables.items()
        }


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(FEATURES), compute_text_features(texts).ravel()
    )
