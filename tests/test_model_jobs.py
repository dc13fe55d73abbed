"""Test the training and scoring jobs with full-size models."""

import itertools
import math

import numpy as np
import pytest
from lapsewise.features.policies import POLICY_FEATURES
from lapsewise.plans import policies, policies_sql, preparation
from lapsewise.sources.versions import read_published
from lapsewise.streaming.scores import stream_score_policies
from tests import brute_force
from tests.comparing import assert_rows_equal, connect_duckdb

pytestmark = pytest.mark.slow


def load_policy_model_table(data_dir):
    with connect_duckdb(data_dir) as connection:
        return (
            connection.sql(policies_sql.POLICY_MODEL_TABLE).df().set_index("policy_id")
        )


def to_feature_matrix(pdf) -> np.ndarray:
    return pdf[list(POLICY_FEATURES)].to_numpy(float)


@pytest.fixture(scope="module")
def saved_table(spark, small_tables, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("export")
    preparation.export_training_csv(spark, small_tables, str(output_dir))
    return str(output_dir / "training_table")


def assert_metrics_consistent(row, n_rows):
    assert (row.n_test, row.n_train) == (
        math.ceil(n_rows / 5),
        n_rows - math.ceil(n_rows / 5),
    )
    assert row.tp + row.fp + row.fn + row.tn == row.n_test
    assert row.f1 == pytest.approx(2 * row.tp / (2 * row.tp + row.fp + row.fn))


def test_single_feature_auc_matches_pairwise_auc(spark, odd_tables):
    labelled = load_policy_model_table(odd_tables).query("churnlabel in (0, 1)")
    auc_by_feature = {
        name: brute_force.pairwise_auc(
            labelled.churnlabel.to_numpy(int), labelled[name]
        )
        for name in POLICY_FEATURES
    }
    expected = [(name, auc, max(auc, 1 - auc)) for name, auc in auc_by_feature.items()]
    assert_rows_equal(policies.policy_feature_auc(spark, odd_tables), expected)


def test_forest_job_respects_depth_and_publishes_feature_importances(
    spark, odd_tables, tmp_path
):
    zero_depth_scores = policies.policy_forest_scores(spark, odd_tables, forest_depth=0)
    assert zero_depth_scores.select("churn_probability").distinct().count() == 1
    policies.policy_forest_scores(spark, odd_tables, str(tmp_path), forest_depth=2)
    importances = dict(
        row[:2]
        for row in read_published(spark, f"{tmp_path}/policy_importances").collect()
    )
    assert set(importances) == set(POLICY_FEATURES) and sum(
        importances.values()
    ) == pytest.approx(1)


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_logistic_jobs_match_newton_reference(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    pdf = load_policy_model_table(data_dir)
    labelled = pdf[pdf.churnlabel.isin([0, 1])]
    weights = brute_force.fit_logistic_newton(
        to_feature_matrix(labelled), labelled.churnlabel.to_numpy(int)
    )
    coefficients = dict(
        policies.policy_logistic_coefficients(spark, data_dir).collect()
    )
    assert coefficients == pytest.approx(
        dict(zip([*POLICY_FEATURES, "intercept"], weights)), abs=1e-5
    )

    pdf["probability"] = 1 / (
        1 + np.exp(-to_feature_matrix(pdf) @ weights[:-1] - weights[-1])
    )
    open_policies = pdf[pdf.churnlabel.isna()]
    for job, expected in [
        (policies.score_open_policies, open_policies),
        (stream_score_policies, pdf),
    ]:
        rows = job(spark, data_dir, str(tmp_path)).collect()
        assert len(rows) == len(expected)
        assert dict(row[:2] for row in rows) == pytest.approx(
            expected.probability.to_dict(), abs=1e-4
        )
        assert all(row.prediction == (row.churn_probability > 0.5) for row in rows)


@pytest.mark.parametrize(
    "job",
    [
        policies.policy_forest_scores,
        policies.policy_boosted_scores,
        policies.policy_network_scores,
    ],
)
def test_policy_models_beat_single_feature_baseline_on_test_set(
    spark, medium_tables, job
):
    rows = job(spark, medium_tables).collect()
    pdf = load_policy_model_table(medium_tables)
    assert sorted(row.policy_id for row in rows) == sorted(
        pdf.index[pdf.churnlabel.notna()]
    )
    ids, labels, _, scores, _ = zip(*(row for row in rows if row.subset == "test"))
    assert len(ids) == math.ceil(len(rows) / 5)
    baseline_auc = brute_force.best_single_feature_auc(
        labels, to_feature_matrix(pdf.loc[list(ids)])
    )
    assert brute_force.pairwise_auc(labels, scores) > baseline_auc


def test_network_scores_all_edge_case_policies_using_published_split(spark, odd_tables):
    scores = policies.policy_network_scores(spark, odd_tables).collect()
    split = policies.stratified_policy_split(spark, odd_tables)
    assert_rows_equal([row[:3] for row in scores], split.drop("class_train_rows"))
    assert all(
        0 <= row.churn_probability <= 1
        and row.prediction == (row.churn_probability >= 0.5)
        for row in scores
    )


def get_validated_folds(spark, data_dir):
    """Return the cross-validation folds, checking that their counts match holding out each labelled policy once."""
    labels = load_policy_model_table(data_dir).query("churnlabel in (0, 1)").churnlabel
    folds = sorted(policies.cross_validate_logistic(spark, data_dir).collect())
    assert [fold.fold for fold in folds] == [1, 2, 3, 4, 5]
    assert (
        {fold.n_train + fold.n_test for fold in folds}
        == {sum(fold.n_test for fold in folds)}
        == {len(labels)}
    )
    assert [fold.n_test_positive for fold in folds] == [
        len(range(i, int(labels.sum()), 5)) for i in range(5)
    ]
    return folds


def test_cross_validation_auc_beats_single_feature_baseline(spark, medium_tables):
    labelled = load_policy_model_table(medium_tables).dropna()
    baseline_auc = brute_force.best_single_feature_auc(
        labelled.churnlabel.to_numpy(int), to_feature_matrix(labelled)
    )
    assert (
        np.mean([fold.roc_auc for fold in get_validated_folds(spark, medium_tables)])
        > baseline_auc
    )


def test_cross_validation_auc_is_low_for_random_labels(spark, odd_tables):
    assert (
        np.mean([fold.roc_auc for fold in get_validated_folds(spark, odd_tables)]) < 0.7
    )
