import statistics

import pytest
from pyspark.sql import functions as F

from lapsewise.models.validation import split_without_key
from lapsewise.operators import splitting
from lapsewise.operators.splitting import (
    stratified_folds,
    stratified_split,
    allocate_train_counts,
)
from lapsewise.operators.weights import balanced_weights, positive_weights
from lapsewise.plans.policies import stratified_policy_split
from lapsewise.runtime import create_local_df
from tests import brute_force
from tests.comparing import assert_rows_equal, get_physical_plan


def make_labelled_df(spark, n_negative, n_positive):
    return spark.range(n_negative + n_positive).withColumn(
        "label", (F.col("id") >= n_negative).cast("int")
    )


@pytest.mark.parametrize(
    "class_rows, quotas",
    [
        ({0: 10, 1: 5}, {0: 8, 1: 4}),
        ({0: 2, 1: 2}, {0: 2, 1: 1}),
        ({0: 7, 1: 4}, {0: 5, 1: 3}),
        ({"a": 3, "b": 3, "c": 3}, {"a": 3, "b": 2, "c": 2}),
        ({0: 4 * 10**17, 1: 10**17}, {0: 32 * 10**16, 1: 8 * 10**16}),
    ],
)
def test_train_counts_are_allocated_by_largest_remainder_then_lowest_class(
    class_rows, quotas
):
    assert allocate_train_counts(class_rows) == quotas


def test_split_is_exact_random_and_shuffle_free(spark):
    split = stratified_split(make_labelled_df(spark, 7_001, 3_000), "label", ["id"])
    sizes = [
        ("train", 0, 5_600, 7_001),
        ("test", 0, 1_401, 7_001),
        ("train", 1, 2_400, 3_000),
        ("test", 1, 600, 3_000),
    ]
    assert_rows_equal(split.sizes(), sizes)
    assert statistics.fmean(row.id for row in split.test().collect()) == pytest.approx(
        5_000, abs=150
    )
    assert "Exchange" not in get_physical_plan(split.rows)


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_labelled_df(spark, 200, 100)
    test_rows = set(stratified_split(df, "label", ["id"]).test().collect())
    assert (
        set(stratified_split(df.repartition(7), "label", ["id"]).test().collect())
        == test_rows
    )
    assert (
        set(stratified_split(df, "label", ["id"], seed=1).test().collect()) != test_rows
    )


def test_split_sizes_are_exact_when_random_values_collide(spark, monkeypatch):
    monkeypatch.setattr(splitting, "random_bits", lambda *_: F.col("id") % 2)
    assert (
        stratified_split(make_labelled_df(spark, 100, 50), "label", ["id"])
        .test()
        .count()
        == 30
    )


def test_small_class_can_have_no_test_rows(spark):
    sizes_df = stratified_split(make_labelled_df(spark, 2, 2), "label", ["id"]).sizes()
    assert_rows_equal(
        sizes_df,
        [("train", 0, 2, 2), ("test", 0, 0, 2), ("train", 1, 1, 2), ("test", 1, 1, 2)],
    )


def test_split_rejects_single_row_class_but_accepts_empty_input(spark):
    with pytest.raises(ValueError, match="at least two rows"):
        stratified_split(make_labelled_df(spark, 9, 1), "label", ["id"])
    assert (
        stratified_split(make_labelled_df(spark, 0, 0), "label", ["id"]).rows.count()
        == 0
    )


def test_split_without_key_samples_duplicates_independently_and_deterministically(
    spark,
):
    df = create_local_df(
        spark, [(float(i % 3), i % 2) for i in range(600)], "x double, churn int"
    )
    test_counts = split_without_key(df).test().groupBy("x", "churn").count().collect()
    assert sum(n for *_, n in test_counts) == 120
    assert len(test_counts) == 6 and all(8 <= n <= 32 for *_, n in test_counts)
    assert_rows_equal(
        split_without_key(df.repartition(5)).test().groupBy("x", "churn").count(),
        test_counts,
    )


def test_remainder_rows_are_assigned_to_first_folds(spark):
    folds = (
        stratified_folds(make_labelled_df(spark, 52, 3), "label", ["id"])
        .groupBy("label", "fold")
        .count()
    )
    assert_rows_equal(
        folds,
        [
            (0, 1, 11),
            (0, 2, 11),
            (0, 3, 10),
            (0, 4, 10),
            (0, 5, 10),
            (1, 1, 1),
            (1, 2, 1),
            (1, 3, 1),
        ],
    )


def test_class_weights():
    assert balanced_weights({0: 8, 1: 4}) == {0: 0.75, 1: 1.5}
    assert positive_weights({0: 8, 1: 4}) == {0: 1, 1: 2}
    assert positive_weights({0: 8}) == {0: 1, 1: 1}


def test_labelled_policy_split_matches_allocated_counts(spark, odd_tables):
    labels = [
        policy["churnlabel"] for policy in brute_force.table(odd_tables, "policies")
    ]
    class_counts = {label: labels.count(label) for label in (0, 1)}
    expected = [
        (label, subset, n_train, n_rows)
        for label, n_train in allocate_train_counts(class_counts).items()
        for subset, n_rows in (
            ("train", n_train),
            ("test", class_counts[label] - n_train),
        )
    ]
    split_df = stratified_policy_split(spark, odd_tables)
    assert_rows_equal(
        split_df.groupBy("churnlabel", "subset", "class_train_rows").count(), expected
    )
