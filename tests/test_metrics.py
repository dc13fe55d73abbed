import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewise.operators.estimates import approx_distinct_string_counts, approx_roc_auc
from lapsewise.operators.metrics import (
    classification_report,
    confusion_matrix,
    log_loss,
)
from lapsewise.operators.roc import ThresholdCounts
from lapsewise.plans import evaluation, holders, quality
from lapsewise.runtime import create_local_df
from tests import brute_force
from tests.comparing import assert_rows_equal, get_physical_plan


def make_scores_df(spark, labels, scores):
    return create_local_df(spark, zip(labels, scores), "label int, score double")


def assert_rank_error(values, estimate, quantile):
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).mean() <= quantile + 0.001
    assert (values > estimate).mean() <= 1 - quantile + 0.001


def test_classification_metrics_treat_one_as_positive_class(spark):
    df = create_local_df(
        spark, list(zip([1, 1, 0, 0, 0, 0], [1, 0, 0, 0, 0, 1])), "label int, guess int"
    )
    assert_rows_equal(
        classification_report(df, "label", "guess"), [(6, 4 / 6, 0.5, 0.5, 0.5)]
    )
    assert_rows_equal(
        confusion_matrix(df, "label", "guess"),
        [(0, 0, 3), (0, 1, 1), (1, 0, 1), (1, 1, 1)],
    )


def test_undefined_metrics_and_empty_confusion_matrix_cells_are_zero(spark):
    df = create_local_df(spark, [(0, 0)], "label int, guess int")
    assert_rows_equal(
        classification_report(df, "label", "guess"), [(1, 1.0, 0.0, 0.0, 0.0)]
    )
    assert_rows_equal(
        confusion_matrix(df, "label", "guess"),
        [(0, 0, 1), (0, 1, 0), (1, 0, 0), (1, 1, 0)],
    )


def test_log_loss_clips_extreme_probabilities(spark):
    assert_rows_equal(
        log_loss(make_scores_df(spark, [0, 1], [0.5, 0.5]), "label", "score"),
        [(2, math.log(2), 0)],
    )
    assert_rows_equal(
        log_loss(make_scores_df(spark, [0, 1], [1.0, 1.0]), "label", "score"),
        [(2, -math.log(1e-15) / 2, 1)],
    )


def test_threshold_metrics_handle_tied_scores(spark):
    thresholds = ThresholdCounts.of(
        make_scores_df(spark, [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.8]), "label", "score"
    )
    assert_rows_equal(thresholds.roc_auc(), [(2, 2, 0.875)])
    assert_rows_equal(
        thresholds.roc_curve().select("fpr", "tpr"),
        [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)],
    )
    assert_rows_equal(thresholds.best_f1(), [(0.5, 2, 1, 0, 2 / 3, 1.0, 0.8)])
    assert_rows_equal(
        thresholds.scorecard().select("tp", "fp", "fn", "tn"), [(1, 0, 1, 2)]
    )
    assert_rows_equal(
        thresholds.scorecard(inclusive=True).select("tp", "fp", "fn", "tn"),
        [(2, 1, 0, 1)],
    )


def test_roc_curve_drops_intermediate_collinear_points(spark):
    thresholds = ThresholdCounts.of(
        make_scores_df(spark, [0] * 300 + [1] * 300, np.linspace(0, 1, 600)),
        "label",
        "score",
    )
    assert_rows_equal(
        thresholds.roc_curve().select("fp", "tp"),
        [(0, 0), (0, 1), (0, 300), (300, 300)],
    )
    assert thresholds.roc_curve(drop_intermediate=False).count() == 601


@pytest.mark.parametrize(
    "reshape",
    [
        lambda s: s,
        lambda s: s.round(1),
        lambda s: 0.5 + s * 1e-12,
        lambda s: np.maximum(s, 0.7),
    ],
    ids=["distinct", "tied", "crowded", "one_hot_score"],
)
def test_exact_and_approx_auc_match_pairwise_auc(spark, reshape):
    rng = np.random.default_rng(5)
    scores = rng.uniform(size=6_000)
    labels = (rng.uniform(size=6_000) < scores**4).astype(int)
    df = make_scores_df(spark, labels, reshape(scores))
    expected_auc = brute_force.pairwise_auc(labels, reshape(scores))
    assert ThresholdCounts.of(
        df, "label", "score"
    ).roc_auc().first().roc_auc == pytest.approx(expected_auc, abs=1e-12)
    estimate = approx_roc_auc(df, "label", "score").first()
    assert tuple(estimate) == pytest.approx(
        (labels.sum(), 6_000 - labels.sum(), expected_auc), abs=0.0014
    )


def test_approx_auc_matches_exact_auc_per_model(spark, odd_tables):
    exact = {
        row.model_name: tuple(row)[1:4]
        for row in evaluation.exact_roc_auc(spark, odd_tables).collect()
    }
    estimated = {
        row.model_name: tuple(row)[1:]
        for row in evaluation.approx_roc_auc(spark, odd_tables).collect()
    }
    assert estimated == {
        model: pytest.approx(row, abs=0.002) for model, row in exact.items()
    }


def test_hll_sketches_are_built_per_scan_task(spark):
    plan = get_physical_plan(
        approx_distinct_string_counts(
            spark.range(0, 100, 1, 50).selectExpr("cast(id AS string)")
        )
    )
    assert "Coalesce" not in plan and "hll_union_agg" in plan


def test_approx_distinct_counts_include_empty_strings_but_not_nulls(spark):
    id_string = F.col("id").cast("string")
    df = (
        spark.range(100_000)
        .select(id_string, F.lit(""), F.when(F.lit(False), id_string))
        .toDF("ids", "blank", "none")
    )
    estimates = {
        name: tuple(counts)
        for name, *counts in approx_distinct_string_counts(df).collect()
    }
    assert estimates == {
        "ids": (100_000, pytest.approx(100_000, rel=0.03)),
        "blank": (100_000, 1),
        "none": (0, 0),
    }


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_category_counts_are_within_five_percent(spark, tables):
    rows = quality.approx_category_counts(spark, tables).collect()
    source_tables = {
        name: brute_force.table(tables, name)
        for name in ("policyholders", "plan_quotes", "insurance_claims")
    }
    assert {row.table_name for row in rows} == set(source_tables)
    for table_name, name, n_values, estimate in rows:
        values = [
            row[name] for row in source_tables[table_name] if row[name] is not None
        ]
        assert (n_values, estimate) == (
            len(values),
            pytest.approx(len(set(values)), rel=0.05, abs=1),
        )


def test_approx_medians_are_within_rank_error_bound(spark, tables):
    rows = quality.approx_fill_medians(spark, tables).collect()
    source_tables = {
        name: brute_force.table(tables, name)
        for name in ("policyholders", "medical_records")
    }
    assert len(rows) == 15
    for table_name, name, n_values, estimate in rows:
        values = [
            row[name]
            for row in source_tables[table_name]
            if row[name] is not None and math.isfinite(row[name])
        ]
        assert n_values == len(values)
        assert_rank_error(values or [0], estimate, 0.5)


def test_claim_summaries_use_each_claims_latest_version(spark, tables):
    versions = sorted(
        brute_force.table(tables, "insurance_claims"),
        key=lambda claim: claim["updated_at"],
    )
    amounts_by_type = {}
    for claim in {claim["claim_id"]: claim for claim in versions}.values():
        claim_type = (claim["claim_type"] or "").strip().lower()
        if claim["claim_amount"] is not None:
            amounts_by_type.setdefault(
                "unknown" if claim_type in ("", "nan") else claim_type, []
            ).append(claim["claim_amount"])
    rows = quality.approx_claim_summary(spark, tables).collect()
    expected = [
        (claim_type, len(values), float(np.mean(values)), float(np.std(values)))
        for claim_type, values in amounts_by_type.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    for row in rows:
        assert_rank_error(amounts_by_type[row.claim_type], row.p90_estimate, 0.9)


def test_approx_risk_split_uses_single_threshold_near_median(spark, tables):
    rows = holders.approx_risk_split(spark, tables).collect()
    (threshold,) = {row.threshold for row in rows}
    assert_rank_error([row.risk_score for row in rows], threshold, 0.5)
    assert all(row.high_risk == (row.risk_score > threshold) for row in rows)
