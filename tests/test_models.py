import numpy as np
import pyarrow as pa
import pytest
from lapsewise.models.base import TrainingSet
from lapsewise.models.boosting import train_boosted_trees
from lapsewise.models.logistic import train_logistic
from lapsewise.operators.shuffling import epoch_batches, epoch_shards, row_hash
from lapsewise.runtime import checkpoint, create_local_df
from tests import brute_force
from tests.comparing import column

FEATURES = ["strong", "curved.part", "idle", "fixed"]
SCHEMA = (
    "id long, strong double, `curved.part` double, idle double, fixed double, churn int"
)


def generate_churn_data(seed: int, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate features and labels where churn increases with the first feature and the magnitude of the second."""
    rng = np.random.default_rng(seed)
    features = np.column_stack([rng.normal(size=(n_rows, 3)), np.zeros(n_rows)])
    latent_score = (
        2 * features[:, 0]
        + 2 * np.abs(features[:, 1])
        + rng.logistic(scale=0.5, size=n_rows)
    )
    return features, (latent_score > 3).astype(int)


def make_training_df(spark, features, labels):
    return create_local_df(spark, zip(range(len(labels)), *features.T, labels), SCHEMA)


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.of(
        make_training_df(spark, *generate_churn_data(1, 6_000)),
        FEATURES,
        "churn",
        ["id"],
    )


def assert_model_generalizes(spark, model, n_rows: int = 1_000) -> None:
    """Assert that AUC on unseen data is close to that of the true signal and that duplicate rows get equal scores."""
    features, labels = generate_churn_data(2, n_rows)
    duplicated_df = make_training_df(
        spark, np.tile(features, (2, 1)), np.tile(labels, 2)
    ).repartition(3)
    scores = column(model.score(duplicated_df), "churn_probability")
    assert scores[:n_rows] == scores[n_rows:] and 0 <= min(scores) and max(scores) <= 1
    oracle_auc = brute_force.pairwise_auc(
        labels, features[:, 0] + np.abs(features[:, 1])
    )
    assert brute_force.pairwise_auc(labels, scores[:n_rows]) > oracle_auc - 0.02


def test_training_requires_both_classes(spark):
    features, labels = generate_churn_data(1, 20)
    for invalid_labels in (labels * 0, labels * 2):
        with pytest.raises(ValueError, match="both classes"):
            TrainingSet.of(
                make_training_df(spark, features, invalid_labels),
                FEATURES,
                "churn",
                ["id"],
            )


def test_shards_are_independent_of_input_partitioning(spark, training):
    repartitioned = TrainingSet.of(
        make_training_df(spark, *generate_churn_data(1, 6_000)).repartition(7),
        FEATURES,
        "churn",
        ["id"],
    )
    assert training.n_shards > 1
    assert repartitioned.rows.collect() == training.rows.collect()


def test_logistic_regression_converges_to_optimum(training):
    model = train_logistic(training)
    actual = [*model.coefficients.values(), model.intercept]
    assert actual == pytest.approx(
        brute_force.fit_logistic_newton(*generate_churn_data(1, 6_000)), abs=1e-5
    )
    assert model.coefficients["fixed"] == 0


def test_boosted_trees_generalize_to_unseen_data(spark, training):
    assert_model_generalizes(
        spark, train_boosted_trees(training, rounds=5, max_bins=32)
    )
    assert_model_generalizes(
        spark, train_boosted_trees(training, rounds=5), n_rows=8_000
    )


def test_epoch_shards_match_epoch_batches_row_order(spark):
    df = spark.range(500)
    batches = epoch_batches(df, ["id"], n_epochs=2, batch_rows=32).filter("epoch = 2")
    for n_shards in (2, 7):
        shards = epoch_shards(
            df.withColumn("draw", row_hash(["id"])), "draw", 2, n_shards
        )
        assert [row.id for row in shards.collect()] == column(
            batches, "id", order="row_position"
        )
