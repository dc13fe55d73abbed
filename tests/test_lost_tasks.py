"""Results must not change when tasks fail mid-partition and are retried."""

from dataclasses import replace

from pyspark import TaskContext
from pyspark.sql import functions as F

from lapsewise.features.holders import build_feature_table
from lapsewise.operators.splitting import stratified_split
from lapsewise.plans import holders_sql
from lapsewise.plans.holders import load_sources_from_tables
from tests.comparing import assert_matches_sql, assert_rows_equal


def inject_task_failures(df):
    """Fail the first attempt of each task that reads `df`, and reverse the rows in each batch on retry."""

    def fail_first_attempt(batches):
        is_retry = TaskContext.get().attemptNumber() > 0
        for batch in batches:
            yield batch[::-1] if is_retry else batch
            if not is_retry:
                raise ConnectionError("made-up loss of a task")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_features_and_labels_are_unchanged_by_task_retries(
    spark, odd_tables, many_ranges
):
    sources = load_sources_from_tables(spark, odd_tables)
    features = build_feature_table(
        replace(sources, holders=inject_task_failures(sources.holders.coalesce(1)))
    )
    assert_matches_sql(
        features.drop("row_position"), holders_sql.CHURN_FEATURES, odd_tables
    )


def test_stratified_split_is_unchanged_by_task_retries(spark):
    df = spark.range(0, 300, 1, 1).withColumn("churn", F.col("id") % 2)
    assert_rows_equal(
        stratified_split(inject_task_failures(df), "churn", ["id"]).rows,
        stratified_split(df, "churn", ["id"]).rows,
    )
