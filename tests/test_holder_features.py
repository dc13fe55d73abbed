from dataclasses import replace

import pytest

from lapsewise.features.holders import (
    FEATURES,
    build_feature_table,
    build_holder_attributes,
)
from lapsewise.plans.holders import load_sources_from_tables


@pytest.fixture
def sources(spark, odd_tables):
    return load_sources_from_tables(spark, odd_tables)


def test_error_lists_all_missing_columns(sources):
    incomplete_sources = replace(
        sources,
        holders=sources.holders.drop("smoker"),
        plans=sources.plans.drop("oi", "policy_tier"),
    )
    with pytest.raises(
        KeyError, match="policyholders.smoker, plans.oi, plans.policy_tier"
    ):
        build_holder_attributes(incomplete_sources)


@pytest.mark.parametrize("side", ["medical", "plans"])
def test_empty_secondary_source_raises(sources, side):
    with pytest.raises(ValueError, match="no rows"):
        build_holder_attributes(
            replace(sources, **{side: getattr(sources, side).limit(0)})
        )


def test_missing_city_column_assigns_all_rows_to_tier_1(sources):
    features_df = build_feature_table(
        replace(sources, holders=sources.holders.drop("city"))
    )
    assert features_df.columns == ["row_no", "row_position", *FEATURES, "churnlabel"]
    rows = features_df.collect()
    assert {row.city_tier for row in rows} == {"tier_1"}
    assert sum(row.churnlabel for row in rows) == len(rows) // 2


def test_empty_policyholders_give_empty_feature_table(sources):
    assert (
        build_feature_table(replace(sources, holders=sources.holders.limit(0))).count()
        == 0
    )
