"""Process the claims change feed, whose rows can be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.features.policies import (
    POLICY_ID,
    get_latest_claims,
    with_claim_features,
)
from lapsewise.operators.joins import filter_by_keys
from lapsewise.runtime import checkpoint, run_concurrently, resolve_work_dir
from lapsewise.sources.tables import read_table
from lapsewise.streaming.runner import run_available_now, read_table_stream
from lapsewise.streaming.sinks import KeyedTable


def stream_claim_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into a table of current claims. A row is only replaced by a newer version."""
    job_dir = f"{resolve_work_dir(spark, output)}/current_claims"
    claims_table = KeyedTable(spark, job_dir, ["claim_id"])
    run_available_now(
        get_latest_claims(read_table_stream(spark, source, "insurance_claims")),
        job_dir,
        claims_table.upsert,
    )
    return claims_table.read()


def stream_claim_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the claim count, claim frequency and no-claim years of every policy with claims.

    A new version can reassign a claim to another policy, so each batch decrements the count of a claim's
    previous policy and increments that of its current one. Only policies whose count changed are upserted.
    """
    job_dir = f"{resolve_work_dir(spark, output)}/claim_features"
    claim_policy_table = KeyedTable(spark, f"{job_dir}/owners", ["claim_id"])
    feature_table = KeyedTable(spark, f"{job_dir}/features", [POLICY_ID])
    policy_terms = read_table(spark, source, "policies").select(
        POLICY_ID,
        "policy_start_date",
        "policy_end_date",
        F.lit(True).alias("is_registered"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current = checkpoint(get_latest_claims(batch_df))
        previous = claim_policy_table.read_before(batch_id, current.select("claim_id"))
        if previous is not None:
            previous = checkpoint(previous)
            current = checkpoint(get_latest_claims(current.unionByName(previous)))
        deltas = checkpoint(_compute_claim_count_deltas(previous, current))
        changed_keys = deltas.select(POLICY_ID)
        existing = feature_table.read_before(batch_id, changed_keys)
        counts = (
            deltas
            if existing is None
            else _sum_claim_counts(deltas.unionByName(existing.select(*deltas.columns)))
        )
        updated = with_claim_features(
            counts.join(filter_by_keys(policy_terms, changed_keys), POLICY_ID, "left")
        )
        run_concurrently(
            spark,
            [
                lambda: feature_table.upsert(updated, batch_id),
                lambda: claim_policy_table.upsert(current, batch_id),
            ],
        )

    change_feed = read_table_stream(spark, source, "insurance_claims").select(
        "claim_id", "updated_at", POLICY_ID
    )
    run_available_now(change_feed, job_dir, process_batch)
    policies_with_claims = feature_table.read().filter(
        F.col("is_registered") & (F.col("claim_count") > 0)
    )
    return policies_with_claims.select(
        POLICY_ID, "claim_count", "claim_frequency_ratio", "no_claim_years"
    )


def _compute_claim_count_deltas(
    previous: DataFrame | None, current: DataFrame
) -> DataFrame:
    deltas = current.select(POLICY_ID, F.lit(1).alias("claim_count"))
    if previous is not None:
        deltas = deltas.unionByName(
            previous.select(POLICY_ID, F.lit(-1).alias("claim_count"))
        )
    return _sum_claim_counts(deltas.filter(F.col(POLICY_ID).isNotNull())).filter(
        F.col("claim_count") != 0
    )


def _sum_claim_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(POLICY_ID).agg(F.sum("claim_count").alias("claim_count"))
