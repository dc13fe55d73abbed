"""Incrementally ingest delivered files as they are added to the manifest."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.runtime import run_concurrently, resolve_work_dir
from lapsewise.sources.datasets import RECORD_DATASETS, Delivery, read_deliveries
from lapsewise.sources.decoding import MISSING, OK
from lapsewise.sources.register import REGISTER_TABLE
from lapsewise.streaming.runner import run_available_now, read_table_stream
from lapsewise.streaming.sinks import AppendTable


def stream_file_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load each policyholder, medical and plan file into its table exactly once, and return the ingestion ledger.

    Missing and rejected files are recorded in a quarantine table with their path and the reason.
    """
    job_dir = f"{resolve_work_dir(spark, output)}/ingest"
    ledger = AppendTable(spark, f"{job_dir}/ledger")
    quarantine = AppendTable(spark, f"{job_dir}/quarantine")

    def load_batch(manifest: DataFrame, batch_id: int) -> None:
        def append_records(delivery: Delivery) -> None:
            AppendTable(spark, f"{job_dir}/{delivery.dataset.name}").append(
                delivery.records(), batch_id
            )

        deliveries = read_deliveries(manifest, RECORD_DATASETS)
        run_concurrently(
            spark, [partial(append_records, delivery) for delivery in deliveries]
        )
        quarantine.append(
            reduce(DataFrame.unionByName, map(Delivery.rejected, deliveries)), batch_id
        )
        # Write the ledger last, so it never lists a file whose records have not been committed.
        ledger.append(
            _build_ledger_entries(
                reduce(DataFrame.unionByName, map(Delivery.files, deliveries))
            ),
            batch_id,
        )

    run_available_now(
        read_table_stream(spark, source, REGISTER_TABLE), job_dir, load_batch
    )
    return ledger.read()


def _build_ledger_entries(files: DataFrame) -> DataFrame:
    status = F.col("status")
    load_status = (
        F.when(status == OK, "loaded")
        .when(status == MISSING, MISSING)
        .otherwise("rejected")
    )
    return files.select(
        "file_id",
        "dataset",
        load_status.alias("status"),
        F.col("n_records").alias("rows_loaded"),
    )
