import pytest

from lapsewise import cli
from lapsewise.sources.versions import read_published


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert {"churn_features", "stream_file_ingest"} < set(cli.discover_jobs())
    assert all(name in help_text for name in cli.discover_jobs())


def test_job_prints_result_and_publishes_reports(spark, small_tables, tmp_path, capsys):
    cli.main(
        ["numeric_column_vote", "--input", small_tables, "--output", str(tmp_path)]
    )
    assert "monthly_premium" in capsys.readouterr().out
    assert read_published(spark, f"{tmp_path}/numeric_vote").count() == 9
    assert ("monthly_premium", "double") in read_published(
        spark, f"{tmp_path}/typed_plan_quotes"
    ).dtypes


def test_accepts_job_specific_options(spark, odd_tables, capsys):
    cli.main(["read_any_csv", "--input", odd_tables, "--file-id", "120"])
    assert "|record_no|anychronicdiseases|premiumprice|" in capsys.readouterr().out
