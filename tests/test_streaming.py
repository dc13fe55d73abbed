"""Tests for streaming jobs: file-by-file processing and recovery from a crash between write and commit."""

import shutil
from pathlib import Path

import pytest

from lapsewise.plans import policies_sql
from lapsewise.runtime import create_local_df
from lapsewise.sources.datasets import RECORD_DATASETS
from lapsewise.sources.versions import Versions
from lapsewise.streaming import results_sql, scores, sinks
from lapsewise.streaming.claims import stream_claim_features, stream_claim_upsert
from lapsewise.streaming.deliveries import stream_file_ingest
from lapsewise.streaming.holders import (
    stream_city_tiers,
    stream_distinct_policyholders,
    stream_scaler_statistics,
)
from lapsewise.streaming.runner import BATCH_BYTES_CONFIG_KEY, STATE_STORE_CONFIG
from lapsewise.streaming.scores import stream_daily_metrics, stream_score_policies
from lapsewise.streaming.sinks import AppendTable, KeyedTable
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.odd_tables import FILES_PER_TABLE, POLICY_IDS

SQL_BY_JOB = {
    stream_distinct_policyholders: results_sql.DISTINCT_POLICYHOLDERS,
    stream_city_tiers: results_sql.CURRENT_TIERS,
    stream_scaler_statistics: results_sql.SCALER_STATISTICS,
    stream_daily_metrics: results_sql.DAILY_METRICS,
    stream_claim_upsert: policies_sql.CURRENT_CLAIMS,
    stream_claim_features: results_sql.CLAIM_FEATURES,
}


@pytest.fixture
def run_with_a_crash(spark, odd_tables, tmp_path, settings, monkeypatch):
    """Run a job with one file per batch, crash it between writing and committing batch 1, then restart it."""
    settings(BATCH_BYTES_CONFIG_KEY, "1")

    def inject_failure_after(write):
        def write_then_fail(table, batch_df, batch_id):
            write(table, batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("made-up power cut")

        return write_then_fail

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up power cut"
        ):
            patch.setattr(KeyedTable, "upsert", inject_failure_after(KeyedTable.upsert))
            patch.setattr(
                AppendTable, "append", inject_failure_after(AppendTable.append)
            )
            job(spark, odd_tables, str(tmp_path))
        return job(spark, odd_tables, str(tmp_path))

    return run


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_restarted_stream_matches_batch_result(run_with_a_crash, odd_tables, job):
    assert_matches_sql(run_with_a_crash(job), SQL_BY_JOB[job], odd_tables)


def test_each_file_is_loaded_or_quarantined_exactly_once(
    spark, run_with_a_crash, odd_tables, tmp_path
):
    ingest_log_df = run_with_a_crash(stream_file_ingest)
    files = brute_force.parse_register_files(odd_tables)
    expected = []
    for dataset in RECORD_DATASETS:
        records = brute_force.records(files, dataset)
        assert_rows_equal(
            AppendTable(spark, f"{tmp_path}/ingest/{dataset.name}").read(), records
        )
        for file in (file for file in files if file["dataset"] == dataset.name):
            is_loaded = file["parsed"] and file["is_csv"] == dataset.in_csv
            status = (
                "missing"
                if file["file_bytes"] is None
                else "loaded" if is_loaded else "rejected"
            )
            expected.append(
                (
                    file["file_id"],
                    dataset.name,
                    status,
                    sum(r[0] == file["file_id"] for r in records),
                )
            )
    assert_rows_equal(ingest_log_df, expected)
    quarantine_df = AppendTable(spark, f"{tmp_path}/ingest/quarantine").read().dropna()
    assert_rows_equal(
        quarantine_df.select("file_id"),
        [row[:1] for row in expected if row[2] != "loaded"],
    )


def test_each_policy_is_scored_exactly_once_by_same_model(
    spark, run_with_a_crash, odd_tables, tmp_path, monkeypatch
):
    assert (
        sorted(
            row.policy_id
            for row in run_with_a_crash(stream_score_policies).dropna().collect()
        )
        == POLICY_IDS
    )
    assert len(Versions(spark, f"{tmp_path}/policy_scorer").complete()) == 1
    assert (
        len(Versions(spark, f"{tmp_path}/policy_scores").complete()) == FILES_PER_TABLE
    )

    monkeypatch.setattr(
        scores,
        "claim_counts",
        lambda claims_df: pytest.fail("claims were counted for no new policy"),
    )
    assert stream_score_policies(spark, odd_tables, str(tmp_path)).count() == len(
        POLICY_IDS
    )


def test_each_run_processes_only_new_files(spark, odd_tables, tmp_path):
    source_dir = tmp_path / "source [1]" / "insurance_claims.parquet"
    source_dir.mkdir(parents=True)
    for file in sorted((Path(odd_tables) / source_dir.name).iterdir(), reverse=True):
        shutil.copy(file, source_dir)
        latest_df = stream_claim_upsert(
            spark, str(source_dir.parent), str(tmp_path / "output")
        )
    assert_matches_sql(latest_df, policies_sql.CURRENT_CLAIMS, odd_tables)
    assert_rows_equal(
        stream_claim_upsert(spark, str(source_dir.parent), str(tmp_path / "output")),
        latest_df,
    )
    assert (
        len(Versions(spark, f"{tmp_path}/output/current_claims/changes").complete())
        == FILES_PER_TABLE
    )


def test_stream_supports_single_file_and_restores_session_config(
    spark, small_tables, tmp_path
):
    assert_matches_sql(
        stream_city_tiers(spark, small_tables, str(tmp_path)),
        results_sql.CURRENT_TIERS,
        small_tables,
    )
    assert list(tmp_path.rglob("*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONFIG)


def test_snapshots_preserve_current_and_historical_reads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MIN_BATCHES_PER_SNAPSHOT", 2)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for batch_id in (0, 1, 1, 2):
        table.upsert(
            create_local_df(
                spark, [(0, batch_id), (batch_id + 1, batch_id)], "id long, value int"
            ),
            batch_id,
        )
    assert list(Versions(spark, f"{tmp_path}/snapshots").complete()) == [1]
    assert_rows_equal(table.read(), [(0, 2), (1, 0), (2, 1), (3, 2)])
    assert_rows_equal(table.read_before(2, spark.range(1)), [(0, 1)])
    assert_rows_equal(table.read_before(1, spark.range(9)), [(0, 0), (1, 0)])
    assert table.read_before(0, spark.range(9)) is None
    assert "In(id, [0,1])" in get_physical_plan(
        table.read_before(2, spark.range(2, numPartitions=1))
    )
    large_lookup_df = table.read_before(3, spark.range(2, 1000))
    assert "GreaterThanOrEqual(id,2), LessThanOrEqual(id,999)" in get_physical_plan(
        large_lookup_df
    )


def test_appended_batches_are_compacted_into_one_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MIN_BATCHES_PER_SNAPSHOT", 3)
    table = AppendTable(spark, str(tmp_path))
    for batch_id in (0, 1, 2, 2, 3):
        table.append(
            create_local_df(spark, [(batch_id,), (batch_id,)], "id long"), batch_id
        )
    assert_rows_equal(table.read(), [(batch_id,) for batch_id in range(4)] * 2)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
