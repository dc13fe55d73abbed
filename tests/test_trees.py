"""Tests comparing second-order boosting and fully grown forests with recursive reference implementations."""

import itertools

import numpy as np
import pytest

from lapsewise.models import boosting
from lapsewise.models.base import TrainingSet
from lapsewise.models.boosting import compute_split_thresholds, train_boosted_trees
from lapsewise.runtime import create_local_df
from tests import plain_trees
from tests.comparing import assert_rows_equal, column
from tests.test_models import FEATURES, make_training_df, generate_churn_data


@pytest.fixture(scope="module")
def coarse():
    """Return features and labels with many tied values and some duplicate feature rows with conflicting labels."""
    features, labels = generate_churn_data(5, 400)
    features = features.round(1)
    return np.vstack([features, features[:20]]), np.concatenate(
        [labels, 1 - labels[:20]]
    )


@pytest.fixture(scope="module")
def training(spark, coarse):
    return TrainingSet.of(make_training_df(spark, *coarse), FEATURES, "churn", ["id"])


def test_boosted_trees_match_exact_greedy_search(spark, coarse, training):
    model = train_boosted_trees(training, rounds=4)
    log_odds = plain_trees.check_boosted_trees(model.nodes, FEATURES, *coarse)
    assert max(len(node.node_path) for node in model.nodes) == 6
    scores = column(model.score(make_training_df(spark, *coarse)), "churn_probability")
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-12)


def test_tree_aggregation_over_many_shards_produces_identical_model(
    training, monkeypatch
):
    baseline_model = train_boosted_trees(training, rounds=2, max_depth=2)
    monkeypatch.setattr(TrainingSet, "n_light_tasks", 7)
    monkeypatch.setattr(boosting, "MERGE_FAN_IN", 2)
    assert train_boosted_trees(training, rounds=2, max_depth=2) == baseline_model


def test_high_cardinality_features_use_quantile_binning(spark):
    rows = [
        (i, float(i * i), float(i % 3), float(max(i, 70)), 0.0, i % 2)
        for i in range(100)
    ]
    df = make_training_df(
        spark, np.array(rows)[:, 1:-1], np.array(rows)[:, -1].astype(int)
    )
    thresholds = compute_split_thresholds(
        TrainingSet.of(df, FEATURES, "churn", ["id"]), max_bins=4
    )
    assert thresholds == [
        [(i * i + (i + 1) ** 2) / 2 for i in (24, 49, 74)],
        [0.5, 1.5],
        [70.5, 74.5],
        [],
    ]


def test_too_few_rows_produce_single_leaf_trees(spark):
    df = create_local_df(
        spark, [(0, 1.0, 0), (1, 2.0, 1)], "id int, x double, churn int"
    )
    model = train_boosted_trees(TrainingSet.of(df, ["x"], "churn", ["id"]), rounds=2)
    assert_rows_equal(
        model.table(spark),
        [(tree_no, "", 2, 0.0, 0.5, None, None, None, 0.0) for tree_no in (1, 2)],
    )
    assert column(model.score(df), "churn_probability") == [0.5, 0.5]


def test_boosting_resumed_from_checkpoint_produces_identical_model(
    training, tmp_path, monkeypatch
):
    baseline_model = train_boosted_trees(training, rounds=4, max_depth=2)
    original_grow = boosting._TreeBuilder.grow
    grow_calls = []

    def fail_once(builder, blocks, tree_no):
        grow_calls.append(tree_no)
        if grow_calls == [1, 2, 3, 4]:
            raise InterruptedError
        return original_grow(builder, blocks, tree_no)

    monkeypatch.setattr(boosting, "TREES_PER_SAVE", 2)
    monkeypatch.setattr(boosting._TreeBuilder, "grow", fail_once)
    with pytest.raises(InterruptedError):
        train_boosted_trees(
            training, rounds=4, max_depth=2, progress_folder=str(tmp_path)
        )
    assert (
        train_boosted_trees(
            training, rounds=4, max_depth=2, progress_folder=str(tmp_path)
        )
        == baseline_model
    )
    assert grow_calls == [1, 2, 3, 4, 3, 4]
