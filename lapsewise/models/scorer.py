"""A preprocessor and a logistic model, saved together so that new data can be scored without refitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lapsewise.models.base import TrainingSet
from lapsewise.models.logistic import LogisticModel, train_logistic
from lapsewise.operators.preparation import Preprocessor
from lapsewise.sources.versions import Versions


@dataclass(frozen=True)
class Scorer:
    """Predicts churn probabilities from raw features, handling missing values and unseen categories."""

    preparation: Preprocessor
    model: LogisticModel

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label: str, key: Sequence[str]
    ) -> Scorer:
        """Fit the preprocessor and the model on the same labelled data. ``df`` is scanned several times."""
        preprocessor = Preprocessor.fit(df, features)
        return cls(
            preprocessor,
            train_logistic(
                TrainingSet.of(preprocessor.transform(df), features, label, key)
            ),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Preprocess the features of ``df`` and add the probability and prediction columns."""
        return self.model.score(self.preparation.transform(df))

    def save(self, spark: SparkSession, location: str) -> None:
        """Atomically replace the scorer at ``location``, so readers always get a matching preprocessor and model."""
        with Versions(spark, location).writing() as folder:
            self.preparation.save(spark, folder)
            self.model.save(spark, f"{folder}/terms")

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Scorer:
        """Load the latest scorer saved at ``location``. Raises FileNotFoundError if there is none."""
        folder = Versions(spark, location).latest()
        preprocessor = Preprocessor.load(spark, folder)
        return cls(
            preprocessor,
            LogisticModel.load(spark, f"{folder}/terms", preprocessor.features),
        )
