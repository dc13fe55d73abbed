import re
import time
from math import nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lapsewise import runtime
from lapsewise.plans.deliveries import read_any_csv
from lapsewise.runtime import (
    checkpoint,
    materialize_with_metrics,
    get_shared_dir,
    stage,
)
from lapsewise.sources import csv_splits, folders
from lapsewise.sources.csv_files import read_csv
from lapsewise.sources.tables import read_table
from lapsewise.sources.versions import Versions, publish, read_published
from tests.comparing import assert_rows_equal
from tests.test_lost_tasks import inject_task_failures


def test_published_result_is_replaced_only_by_complete_version(spark, tmp_path):
    output_path = str(tmp_path / "result [a]")
    publish(spark.range(3), output_path)
    with pytest.raises(InterruptedError), Versions(
        spark, output_path
    ).writing() as version_dir:
        spark.range(9).write.parquet(version_dir)
        raise InterruptedError
    assert read_published(spark, output_path).count() == 3
    publish(spark.range(2), output_path)
    assert read_published(spark, output_path).count() == 2


def make_training_df(spark, n_rows):
    return spark.range(n_rows, numPartitions=3).select(
        F.col("id").cast("double").alias("a"), F.lit(1).alias("churn")
    )


def test_read_csv_normalizes_column_names_and_infers_narrowest_types(spark, tmp_path):
    # Synthetic file with unnormalized headers, null values and a record with missing trailing fields.
    text = 'Age ,Income (LPA),Smoker?,Joined,Note\n41,5,TRUE,2024-01-02,"a ""b"",\nc"\n -2 ,NA,false\n'
    (tmp_path / "people.csv").write_text(text, encoding="utf-8-sig")
    people_df = read_csv(spark, str(tmp_path / "people.csv"))
    assert people_df.columns == ["age", "income_lpa", "smoker", "joined", "note"]
    assert [dtype for _, dtype in people_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert_rows_equal(
        people_df,
        [(41, 5.0, True, "2024-01-02", 'a "b",\nc'), (-2, None, False, None, None)],
    )


def test_read_any_csv_splits_single_file_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_splits, "SPLIT_BYTES", 2_000)
    records = "".join(f'{i},"line\n{i},""quoted""",{i / 2}\n' for i in range(500))
    (tmp_path / "_notes [1].csv").write_text(f",Note,note\n{records}")
    notes_df = read_any_csv(spark, str(tmp_path / "_notes [1].csv"))
    assert notes_df.dtypes == [
        ("_1", "bigint"),
        ("note", "string"),
        ("note_3", "double"),
    ]
    assert_rows_equal(notes_df, [(i, f'line\n{i},"quoted"', i / 2) for i in range(500)])
    assert notes_df.select(F.spark_partition_id()).distinct().count() > 1


def test_read_csv_infers_one_schema_per_directory_and_skips_hidden_files(
    spark, tmp_path
):
    (tmp_path / "_versions").mkdir()
    csv_contents = {
        "a.csv": "N,Flag\n1,true\n",
        "b.CSV": "n ,flag\n2.5,FALSE\n",
        "c.csv": "n,flag\n",
    }
    for name, text in (
        csv_contents
        | {"_versions/old.csv": "other\n1\n", ".a.csv": "", "notes.txt": ""}
    ).items():
        (tmp_path / name).write_text(text)
    assert_rows_equal(read_csv(spark, str(tmp_path)), [(1.0, True), (2.5, False)])


# Synthetic, deliberately malformed files.
@pytest.mark.parametrize(
    "texts",
    [
        [b""],
        [b"a,b\n1,2,3\n"],
        [b"a,b\n1,2\n", b"b,c\n1,2\n"],
        [b'a\n"open\n'],
        [b"a\n\xff\n"],
    ],
    ids=["empty", "wide", "mixed", "unclosed", "undecodable"],
)
def test_malformed_csv_error_includes_path(spark, tmp_path, texts):
    for i, content in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(content)
    with pytest.raises(RuntimeError, match=tmp_path.name):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("store", [checkpoint, stage])
def test_materialization_metrics_count_rows_once_despite_task_failures(spark, store):
    df, metrics = materialize_with_metrics(
        store,
        inject_task_failures(spark.range(100, numPartitions=2)),
        F.count("*"),
        F.sum("id"),
    )
    assert metrics == [100, 4950]
    assert_rows_equal(df, [(i,) for i in range(100)])
    for empty_df in (
        spark.range(9).limit(0),
        spark.range(9).filter("id * id = 5").repartition("id"),
    ):
        assert materialize_with_metrics(store, empty_df, F.count("*"), F.sum("id"))[
            1
        ] == [0, None]


def test_metrics_fall_back_to_materialized_table_on_observation_timeout(
    spark, monkeypatch
):
    monkeypatch.setattr(
        runtime.Observation, "get", property(lambda _: time.sleep(3_600))
    )
    monkeypatch.setattr(runtime, "OBSERVATION_WAIT_SECONDS", 0.1)
    assert materialize_with_metrics(checkpoint, spark.range(100), F.max("id"))[1] == [
        99
    ]


def test_scratch_space_cleans_up_only_its_own_directories(spark, tmp_path):
    def list_staging_dirs() -> set[Path]:
        return set(Path(get_shared_dir(spark).removeprefix("file:")).glob("staged-*"))

    existing_df = runtime.stage(spark.range(2))
    existing_dirs = list_staging_dirs()
    with runtime.scratch_space(spark):
        publish(runtime.stage(spark.range(3)), str(tmp_path))
        assert len(list_staging_dirs() - existing_dirs) == 1
    assert list_staging_dirs() == existing_dirs
    assert (existing_df.count(), read_published(spark, str(tmp_path)).count()) == (2, 3)


class FakeClusterContext:
    """Test double for a SparkContext running on a cluster."""

    master, folder = "yarn", None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


def test_shared_dir_requires_checkpoint_config_on_cluster():
    configured_spark = SimpleNamespace(
        sparkContext=FakeClusterContext(),
        conf={"spark.checkpoint.dir": "hdfs:///shared"},
    )
    assert get_shared_dir(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=FakeClusterContext(), conf={}))


def test_local_shared_dir_is_removed_on_process_exit(monkeypatch):
    context, exit_handlers = FakeClusterContext(), []
    context.master = "local[2]"
    monkeypatch.setattr(
        runtime.atexit, "register", lambda *args, **kwargs: exit_handlers.append(args)
    )
    shared_dir = Path(get_shared_dir(SimpleNamespace(sparkContext=context, conf={})))
    assert shared_dir.is_dir()
    for handler, *handler_args in exit_handlers:
        handler(*handler_args)
    assert not shared_dir.exists()
