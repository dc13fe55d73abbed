"""Test backtesting, feature drift and per-epoch shuffling."""

import itertools
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lapsewise.features.policies import POLICY_FEATURES, count_claims_as_of
from lapsewise.models.validation import backtest
from lapsewise.operators.drift import compute_feature_drift
from lapsewise.plans import monitoring, monitoring_sql, policies, policies_sql
from lapsewise.runtime import create_local_df
from lapsewise.sources.versions import read_published
from tests import brute_force
from tests.comparing import assert_rows_equal, connect_duckdb


def prepare_feature_matrix(pdf: pd.DataFrame, train_mask: pd.Series) -> np.ndarray:
    columns = []
    for name in POLICY_FEATURES:
        train_values = pdf[name][train_mask].dropna()
        if name in ("channel", "insurance_plan"):
            codes = {
                value: code for code, value in enumerate(sorted(set(train_values)))
            }
            values = (
                pdf[name]
                .fillna(brute_force.mode(list(train_values)))
                .map(codes)
                .fillna(len(codes))
            )
        else:
            values = pdf[name].astype(float).fillna(train_values.median())
        columns.append(
            (values - values[train_mask].mean()) / (values[train_mask].std(ddof=0) or 1)
        )
    return np.column_stack(columns)


def test_backtest_matches_newton_reference_fitted_on_prior_years(
    spark, small_tables, tmp_path
):
    with connect_duckdb(small_tables) as connection:
        features = (
            connection.sql(policies_sql.POLICY_FEATURE_TABLE)
            .df()
            .drop(columns="claim_count")
        )
        pdf = (
            connection.sql(monitoring_sql.CLAIMS_KNOWN_AT_END)
            .df()
            .merge(features)
            .set_index("policy_id")
        )
    pdf["claim_frequency_ratio"] = pdf.claim_count / pdf.policy_duration
    pdf["no_claim_years"] = pdf.policy_duration / (1 + pdf.claim_count)

    scores = (
        monitoring.backtest_churn_by_year(spark, small_tables, str(tmp_path))
        .toPandas()
        .set_index("policy_id")
    )
    years = [
        year
        for year in set(pdf.end_year)
        if pdf.churnlabel[pdf.end_year < year].nunique() == 2
    ]
    assert (
        sorted(scores.index) == sorted(pdf.index[pdf.end_year.isin(years)])
        and len(years) > 2
    )
    auc_by_year = dict(
        read_published(spark, f"{tmp_path}/backtest_metrics")
        .select("end_year", "roc_auc")
        .collect()
    )
    for year in years:
        train_mask = pdf.end_year < year
        test_mask = pdf.end_year == year
        inputs = prepare_feature_matrix(pdf, train_mask)
        actual = scores.loc[pdf.index[test_mask]]
        weights = brute_force.fit_logistic_newton(
            inputs[train_mask], pdf.churnlabel[train_mask].to_numpy(int)
        )
        expected = 1 / (1 + np.exp(-inputs[test_mask] @ weights[:-1] - weights[-1]))
        assert actual.churn_probability.to_numpy() == pytest.approx(expected, abs=1e-4)
        assert set(actual.n_train) == {train_mask.sum()} and actual.claim_count.equals(
            pdf.claim_count[test_mask]
        )
        assert auc_by_year[year] == pytest.approx(
            brute_force.pairwise_auc(actual.churnlabel, actual.churn_probability)
        )


def test_backtest_skips_periods_without_both_classes_in_history(spark):
    df = create_local_df(
        spark,
        [(0, 1.0, 0, 2020), (1, 2.0, 1, 2021)],
        "id int, x double, churn int, year int",
    )
    scores = backtest(df, ["x"], "churn", ["id"], "year")
    assert (
        scores.columns == [*df.columns, "churn_probability", "prediction", "n_train"]
        and scores.isEmpty()
    )


def test_count_claims_as_of_uses_latest_version_before_cutoff_date(spark):
    rng = random.Random(1)
    end_dates = {f"p{day}": date(2024, 1, day) for day in range(1, 8)}
    timestamps = [
        datetime(2024, 1, day) + timedelta(microseconds=offset)
        for day in range(1, 8)
        for offset in (-1, 0, 1)
    ]
    versions = [
        (f"c{i}", ts, rng.choice([*end_dates, None]))
        for i in range(80)
        for ts in rng.sample(timestamps, i % 6)
    ]

    def count_claims(policy_id):
        policy_by_claim = {
            claim: policy
            for claim, ts, policy in sorted(versions)
            if ts.date() < end_dates[policy_id]
        }
        return list(policy_by_claim.values()).count(policy_id)

    claims = create_local_df(
        spark,
        versions + versions[:30],
        "claim_id string, updated_at timestamp_ntz, policy_id string",
    )
    counts = count_claims_as_of(
        claims,
        create_local_df(spark, end_dates.items(), "policy_id string, ended date"),
        "ended",
    )
    assert_rows_equal(
        counts.where("claim_count > 0"),
        [
            (policy_id, count_claims(policy_id))
            for policy_id in end_dates
            if count_claims(policy_id)
        ],
    )


def test_feature_drift_handles_numeric_string_and_all_null_features(spark, many_ranges):
    baseline = [
        (1, "a", None, 1),
        (2, "a", None, 1),
        (4, "b", None, 1),
        (None, "c", None, 1),
    ]
    current = [
        (0, "A", 5.0, None),
        (3, "a", 6.0, None),
        (4, None, None, None),
        (9, None, None, None),
    ]
    rows = [(row in baseline, *row) for row in baseline + current]
    df = create_local_df(
        spark, rows, "old boolean, number int, text string, late double, gone int"
    )
    assert_rows_equal(
        compute_feature_drift(df, df.columns[1:], F.col("old"), ~F.col("old")),
        [
            ("number", 3, 4, 1, 0, 2 / 3 - 1 / 4, 2),
            ("text", 4, 2, 0, 2, 0.5, 1),
            ("late", 0, 2, 4, 2, None, 2),
            ("gone", 4, 0, 0, 4, None, 0),
        ],
    )


def test_epochs_are_shuffled_independently_into_batches_of_32(spark, medium_tables):
    train = (
        policies.stratified_policy_split(spark, medium_tables)
        .where("subset = 'train'")
        .toPandas()
    )
    shuffled = policies.shuffle_training_epochs(spark, medium_tables).toPandas()
    n_rows = len(train)
    positions = shuffled.pivot(
        index="policy_id", columns="epoch", values="row_position"
    )
    assert list(positions.index) == sorted(train.policy_id) and list(
        positions.columns
    ) == list(range(1, 26))
    assert (np.sort(positions, axis=0) == np.arange(n_rows)[:, None]).all()
    assert shuffled.batch_no.equals(shuffled.row_position // 32 + 1)
    assert (
        shuffled.batch_rows
        == shuffled.groupby(["epoch", "batch_no"]).policy_id.transform("size")
    ).all()

    variables = [
        positions,
        np.arange(n_rows),
        train.sort_values("policy_id").churnlabel,
    ]
    correlations = np.corrcoef(np.column_stack(variables).T) - np.eye(27)
    assert np.abs(correlations[:25]).max() <= 5 / np.sqrt(n_rows)
    for epoch_pair in itertools.pairwise(positions.columns):
        batch_overlap = (positions[list(epoch_pair)] // 32).value_counts()
        assert (batch_overlap * (batch_overlap - 1)).sum() / (
            31 * n_rows
        ) <= 45 / n_rows
