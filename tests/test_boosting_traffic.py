"""Test that the data boosting collects to the driver does not grow with the number of shards."""

import pickle

import numpy as np
from pyspark import RDD

from lapsewise.models import boosting
from lapsewise.models.base import TrainingSet
from lapsewise.models.boosting import train_boosted_trees
from tests.test_models import FEATURES, make_training_df, generate_churn_data


def test_collects_one_sparse_histogram_per_tree_level(spark, monkeypatch):
    features, labels = generate_churn_data(5, 400)
    training_set = TrainingSet.of(
        make_training_df(spark, features.round(), labels), FEATURES, "churn", ["id"]
    )
    original_collect, collected = RDD.collect, []
    monkeypatch.setattr(TrainingSet, "n_light_tasks", 7)
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )
    train_boosted_trees(training_set, rounds=1, max_depth=3)
    assert [len(histograms) for histograms in collected] == [1, 1, 1]
    assert len(pickle.dumps(collected)) < 8_000


def test_sum_histograms_handles_empty_merge_groups(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MERGE_FAN_IN", 2)
    histograms = spark.sparkContext.parallelize(
        [np.array([1, 0, -4]), np.array([2, 0, 4])], 8
    )
    assert boosting._sum_histograms(histograms).tolist() == [3, 0, 0]
