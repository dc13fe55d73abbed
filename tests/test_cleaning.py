from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from lapsewise.operators.cleaning import clean_table
from lapsewise.operators.columns import (
    cast_numeric_like_columns,
    normalize_columns,
    profile_numeric_parsing,
    prefix_columns,
)
from lapsewise.operators.duplicates import (
    drop_duplicate_rows,
    find_dropped_duplicates,
    get_latest_rows,
    add_duplicate_index,
)
from lapsewise.operators.imputation import impute_mean, impute_median, impute_mode
from lapsewise.operators.profiling import (
    class_counts,
    class_distribution,
    preview,
    profile_table,
)
from lapsewise.runtime import create_local_df
from tests.comparing import assert_rows_equal, column, largest_partition_share


def test_column_names_are_normalized_and_prefixed(spark):
    df = spark.range(1).select(
        F.lit(1).alias(" Income (LPA)"), F.lit(2).alias("Known.Allergies")
    )
    assert normalize_columns(df, strict=False).columns == [
        "income_(lpa)",
        "known.allergies",
    ]
    assert prefix_columns(normalize_columns(df), "med_").columns == [
        "med_income_lpa",
        "med_knownallergies",
    ]
    with pytest.raises(ValueError, match="age"):
        normalize_columns(df.toDF("Age", "age."))


def test_numeric_inference_requires_parse_rate_above_80_percent(spark):
    rows = [(i, "x" if i < 2 else "1", None if i == 0 else " 2 ") for i in range(10)]
    df = create_local_df(spark, rows, "id int, four string, more string")
    assert_rows_equal(
        profile_numeric_parsing(df),
        [("four", 10, 8, False, 0), ("more", 10, 9, True, 0)],
    )
    assert cast_numeric_like_columns(df).dtypes == [
        ("id", "int"),
        ("four", "string"),
        ("more", "double"),
    ]
    assert_rows_equal(
        profile_numeric_parsing(df.limit(0)),
        [("four", 0, 0, False, 0), ("more", 0, 0, False, 0)],
    )


def test_profile_counts_nan_as_missing_but_not_empty_strings(spark):
    df = create_local_df(
        spark, [(nan, ""), (inf, None), (1.0, "nan")], "`a.b` double, text string"
    )
    assert_rows_equal(profile_table(df), [("a.b", 1, 3, 2), ("text", 2, 3, 1)])


def test_class_distribution_sorts_by_descending_count_and_excludes_nulls(spark):
    df = create_local_df(spark, [(0,), (1,), (1,), (None,)], "label int")
    assert [tuple(row) for row in class_distribution(df, "label").collect()] == [
        (1, 2),
        (0, 1),
    ]
    with pytest.raises(ValueError, match="1 row"):
        class_counts(df, "label")
    with pytest.raises(ValueError, match="no class label"):
        class_counts(spark.range(500), "id")


def test_preview_returns_first_rows_in_sort_order(spark):
    assert [row.id for row in preview(spark.range(100, 0, -1), ["id"]).collect()] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_deduplication_treats_missing_values_as_equal_and_compares_strings_exactly(
    spark,
):
    rows = [
        (5, nan, "a"),
        (3, None, "a"),
        (9, inf, "a"),
        (1, None, "A"),
        (2, None, ""),
        (4, None, None),
    ]
    df = create_local_df(spark, rows, "id int, x double, text string")
    assert column(drop_duplicate_rows(df, ["id"]), "id") == [1, 2, 3, 4]
    assert drop_duplicate_rows(df.drop("id")).count() == 4
    assert_rows_equal(find_dropped_duplicates(df, "id"), [(5, 3, 3), (9, 3, 3)])


def test_deduplication_keeps_smallest_composite_key(spark):
    df = create_local_df(
        spark, [(2, 1, "a"), (1, 9, "a")], "file int, record int, text string"
    )
    assert_rows_equal(drop_duplicate_rows(df, ["file", "record"]), [(1, 9, "a")])


def test_duplicate_index_spreads_hot_key_across_partitions(spark):
    indexed_df = add_duplicate_index(
        create_local_df(spark, [("hot",)] * 60_001 + [(None,)] * 2, "text string")
    )
    assert_rows_equal(
        indexed_df, [("hot", i) for i in range(60_001)] + [(None, 0), (None, 1)]
    )
    assert largest_partition_share(indexed_df) < 0.45


def test_get_latest_rows_preserves_nulls_in_latest_version(spark):
    rows = [("a", 1, "old"), ("a", 2, None), ("b", None, "undated"), ("b", 0, "dated")]
    df = create_local_df(spark, rows, "id string, version int, text string")
    assert_rows_equal(
        get_latest_rows(df, ["id"], ["version"]), [("a", 2, None), ("b", 0, "dated")]
    )


def test_mean_and_median_imputation_differ_on_all_null_column(spark):
    df = create_local_df(
        spark,
        [(i, x, None) for i, x in enumerate([1, 2, 3, 10, None])],
        "id int, x int, y int",
    )
    assert tuple(impute_mean(df, ["x", "y"]).filter("id = 4").first()) == (4, 4.0, None)
    assert tuple(impute_median(df, ["x", "y"]).filter("id = 4").first()) == (
        4,
        2.5,
        0.0,
    )


def test_impute_mode_breaks_ties_by_smallest_value_and_preserves_type(spark):
    day = date(2024, 2, 29)
    rows = [
        (0, "b", None, True, day),
        (1, "a", None, False, day),
        (2, None, None, None, None),
    ]
    df = create_local_df(
        spark, rows, "id int, text string, empty string, flag boolean, day date"
    )
    assert tuple(impute_mode(df, df.columns[1:]).filter("id = 2").first()) == (
        2,
        "a",
        "unknown",
        False,
        day,
    )


def test_clean_table_imputes_from_deduplicated_rows_and_reports_audit(spark):
    rows = [
        (1, 1, "b", None),
        (2, 1, "b", None),
        (3, 4, "a", None),
        (4, None, None, None),
        (5, None, None, None),
    ]
    df = create_local_df(
        spark, rows, "`Row No` int, `Net Pay.` int, text string, empty string"
    )
    cleaned = clean_table(df, ["Row No"])
    assert cleaned.rows.columns == ["row_no", "net_pay.", "text", "empty"]
    assert_rows_equal(
        cleaned.rows, [(1, 1.0, "b", None), (3, 4.0, "a", None), (4, 2.5, "a", None)]
    )
    assert_rows_equal(
        cleaned.audit(),
        [
            ("net_pay.", 5, 3, 2, 1, 0, 2.5, None),
            ("text", 5, 3, 2, 1, 0, None, "a"),
            ("empty", 5, 3, 5, 0, 3, None, None),
        ],
    )


def test_clean_table_handles_empty_input(spark):
    cleaned = clean_table(create_local_df(spark, [], "text string"))
    assert cleaned.rows.count() == 0
    assert_rows_equal(cleaned.audit(), [("text", 0, 0, 0, 0, 0, None, None)])
