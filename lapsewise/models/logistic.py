"""Class-balanced logistic regression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.filesystem import escape_glob
from lapsewise.functions.names import as_column
from lapsewise.models.base import (
    DRAW,
    PROBABILITY,
    VECTOR,
    WEIGHT,
    Classifier,
    TrainingSet,
)
from lapsewise.operators.weights import balanced_weights
from lapsewise.runtime import create_local_df

MAX_ITERATIONS = 1_000
TOLERANCE = 1e-7

INTERCEPT = "intercept"
COEFFICIENTS_SCHEMA = "term string, coefficient double"


@dataclass(frozen=True)
class LogisticModel(Classifier):
    """A fitted logistic regression with coefficients keyed by feature. Scoring is a native column expression."""

    coefficients: dict[str, float]
    intercept: float

    def with_probability(self, df: DataFrame) -> DataFrame:
        log_odds = sum(
            (as_column(name) * weight for name, weight in self.coefficients.items()),
            F.lit(self.intercept),
        )
        return df.withColumn(PROBABILITY, 1.0 / (1.0 + F.exp(-log_odds)))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame of ``term`` and ``coefficient``, including the intercept."""
        return create_local_df(
            spark,
            [*self.coefficients.items(), (INTERCEPT, self.intercept)],
            COEFFICIENTS_SCHEMA,
        )

    @classmethod
    def from_terms(cls, terms: DataFrame) -> LogisticModel:
        """Build a model from a DataFrame of ``term`` and ``coefficient``."""
        coefficients = dict(terms.select("term", "coefficient").collect())
        intercept = coefficients.pop(INTERCEPT)
        return cls(coefficients, intercept)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.terms(spark).coalesce(1).write.parquet(folder)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: list[str]
    ) -> LogisticModel:
        return cls.from_terms(
            spark.read.schema(COEFFICIENTS_SCHEMA).parquet(escape_glob(folder))
        )


def train_logistic(
    training: TrainingSet, max_iterations: int = MAX_ITERATIONS
) -> LogisticModel:
    """Train a class-balanced logistic regression with L2 regularisation.

    The objective is the weighted sum of log losses plus half the sum of the squared coefficients.
    The intercept is not penalised. MLlib averages the loss over the weights, which sum to the row
    count, so the penalty is divided by that count too.
    """
    estimator = LogisticRegression(
        featuresCol=VECTOR,
        labelCol=training.label,
        weightCol=WEIGHT,
        regParam=1.0 / training.n_rows,
        elasticNetParam=0.0,
        standardization=False,
        maxIter=max_iterations,
        tol=TOLERANCE,
    )
    # The optimum does not depend on row order, so skip the sort and checkpoint.
    partitioned = training.unordered.repartition(training.n_light_tasks, DRAW)
    model = estimator.fit(
        training.weighted_vectors(partitioned, balanced_weights(training.class_rows))
    )
    return LogisticModel(
        dict(zip(training.features, model.coefficients.toArray().tolist())),
        model.intercept,
    )
