"""Streaming jobs that score incoming policies and monitor the scores of other models."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.features.policies import (
    POLICY_ID,
    claim_counts,
    filter_labelled,
    build_policy_feature_table,
    select_profile_columns,
)
from lapsewise.features.scores import MODEL, OUTCOME, SCORE, filter_observed_scores
from lapsewise.models.base import PREDICTION, PROBABILITY
from lapsewise.models.scorer import Scorer
from lapsewise.operators.joins import filter_by_keys
from lapsewise.operators.metrics import (
    CONFUSION_CELLS,
    accuracy,
    count_outcomes,
    f1,
    predict,
)
from lapsewise.plans.policies import fit_policy_scorer
from lapsewise.runtime import checkpoint, resolve_work_dir
from lapsewise.sources.tables import read_tables
from lapsewise.sources.versions import Versions
from lapsewise.streaming.runner import (
    run_available_now,
    deduplicate_stream,
    read_table_stream,
)
from lapsewise.streaming.sinks import AppendTable, KeyedTable


def stream_daily_metrics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update confusion counts, accuracy and F1 per model and day from deduplicated scores."""
    metrics_dir = f"{resolve_work_dir(spark, output)}/daily_metrics"
    key_columns = [MODEL, "score_day"]
    metrics_table = KeyedTable(spark, metrics_dir, key_columns)

    def upsert_batch_metrics(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = checkpoint(
            count_outcomes(batch_df, OUTCOME, PREDICTION, by=key_columns)
        )
        existing_df = metrics_table.read_before(
            batch_id, counts_df.select(*key_columns)
        )
        if existing_df is not None:
            combined_df = counts_df.unionByName(existing_df.select(*counts_df.columns))
            counts_df = combined_df.groupBy(*key_columns).agg(
                *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
            )
        metrics_table.upsert(counts_df.select("*", accuracy(), f1()), batch_id)

    observed_df = filter_observed_scores(
        read_table_stream(spark, source, "score_log")
    ).filter(F.col("scored_at").isNotNull())
    scores_df = observed_df.select(
        "score_id",
        MODEL,
        F.col("scored_at").cast("date").alias("score_day"),
        OUTCOME,
        predict(SCORE).alias(PREDICTION),
    )
    run_available_now(deduplicate_stream(scores_df), metrics_dir, upsert_batch_metrics)
    return metrics_table.read()


def stream_score_policies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score each incoming policy exactly once, joining it to the static profile and claim tables.

    Uses the scorer that ``score_open_policies`` saved in ``output``. If none exists, one is first
    fitted on the current tables and saved there. Streamed rows never update the scorer.
    """
    work_dir = resolve_work_dir(spark, output)
    policies_df, profiles_df, claims_df = read_tables(
        spark, source, "policies", "premium_profiles", "insurance_claims"
    )
    # Aggregate claims lazily and at most once per run, so a run with no policies to process skips the work.
    get_claim_counts = cache(lambda: checkpoint(claim_counts(claims_df)))
    scorer_dir = f"{work_dir}/policy_scorer"
    if not Versions(spark, scorer_dir).complete():
        training_df = build_policy_feature_table(
            filter_labelled(policies_df),
            select_profile_columns(profiles_df),
            get_claim_counts(),
        )
        fit_policy_scorer(checkpoint(training_df)).save(spark, scorer_dir)
    scorer = Scorer.load(spark, scorer_dir)

    scores_dir = f"{work_dir}/policy_scores"
    scores_table = AppendTable(spark, scores_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        ids_df = batch_df.select(POLICY_ID)
        features_df = build_policy_feature_table(
            batch_df,
            select_profile_columns(filter_by_keys(profiles_df, ids_df)),
            filter_by_keys(get_claim_counts(), ids_df),
        )
        scores_table.append(
            scorer.score(features_df).select(POLICY_ID, PROBABILITY, PREDICTION),
            batch_id,
        )

    run_available_now(
        read_table_stream(spark, source, "policies"), scores_dir, score_batch
    )
    return scores_table.read()
