"""Test the reports that jobs publish alongside their results."""

import pytest

from lapsewise.features.holders import FEATURES
from lapsewise.plans import holders, policies, preparation, quality
from lapsewise.sources.versions import read_published
from tests import brute_force
from tests.comparing import assert_rows_equal


@pytest.fixture
def reports(spark, odd_tables, tmp_path):
    """Return a function that runs a job with an output directory and reads the named reports."""

    def run(job, *report_names):
        job(spark, odd_tables, str(tmp_path))
        return [read_published(spark, f"{tmp_path}/{name}") for name in report_names]

    return run


@pytest.fixture
def people(odd_tables):
    return brute_force.table(odd_tables, "policyholders")


def test_export_publishes_profile_and_target_distribution(reports, people):
    profile, target_distribution = reports(
        preparation.export_training_csv, "training_profile", "target_distribution"
    )
    n_rows = len(people)
    assert_rows_equal(
        profile,
        [
            (name, position, n_rows, 0)
            for position, name in enumerate([*FEATURES, "churn"], start=1)
        ],
    )
    assert_rows_equal(
        target_distribution, [(1, n_rows // 2), (0, n_rows - n_rows // 2)]
    )


def test_feature_preview_contains_first_five_policyholders(reports, people):
    (preview,) = reports(holders.feature_table_report, "feature_preview")
    first_row_numbers = sorted(holder["row_no"] for holder in people)[:5]
    assert_rows_equal(
        preview.select("row_position", "row_no"), enumerate(first_row_numbers)
    )


def test_category_codes_follow_sorted_value_order(reports, people):
    (feature_codes,) = reports(preparation.prepare_model_table, "feature_codes")
    assert_rows_equal(
        feature_codes, [("city_tier", f"tier_{code + 1}", code) for code in range(3)]
    )
    (category_codes,) = reports(preparation.encode_categories, "category_codes")
    expected = [
        (name, value, code)
        for name in ("smoker", "city", "occupation")
        for code, value in enumerate(
            sorted({holder[name] for holder in people} - {None})
        )
    ]
    assert_rows_equal(category_codes, expected)


def test_policy_statistics_use_only_labelled_policies(reports, odd_tables):
    (statistics,) = reports(policies.policy_model_table, "policy_statistics")
    labelled_channels = [
        row["channel"]
        for row in brute_force.table(odd_tables, "policies")
        if row["churnlabel"] in (0, 1)
    ]
    non_null = [channel for channel in labelled_channels if channel is not None]
    categories = sorted(set(non_null))
    mode_value = brute_force.mode(non_null)
    mean = sum(
        categories.index(mode_value if channel is None else channel)
        for channel in labelled_channels
    ) / len(labelled_channels)
    channel_stats = statistics.filter("feature = 'channel'").select(
        "fill_text", "categories", "mean"
    )
    assert_rows_equal(channel_stats, [(mode_value, categories, mean)])


@pytest.mark.parametrize(
    "job, table",
    [
        (quality.clean_policyholders, "policyholders"),
        (quality.clean_medical_records, "medical_records"),
    ],
)
def test_cleaning_job_publishes_audit_for_its_table(
    spark, reports, odd_tables, job, table
):
    (audit,) = reports(job, f"{table}_audit")
    assert_rows_equal(
        audit,
        quality.cleaning_audit(spark, odd_tables)
        .filter(f"table_name = '{table}'")
        .drop("table_name"),
    )
    assert {row.rows_before for row in audit.collect()} == {
        len(brute_force.table(odd_tables, table))
    }
