from math import nan

import pytest
from pyspark.sql import functions as F

from lapsewise.operators import encoding
from lapsewise.operators.encoding import frequency_encode, label_encode
from lapsewise.operators.guards import (
    check_leakage,
    require_no_missing_values,
    resolve_target,
    select_features,
    validate_target,
)
from lapsewise.operators.long_preparation import LongFormatPreprocessor
from lapsewise.operators.preparation import Preprocessor, prepare_for_modeling
from lapsewise.operators.scaling import median_split, minmax_scale, standard_scale
from lapsewise.runtime import create_local_df
from tests.comparing import assert_rows_equal, column, get_physical_plan


def make_indexed_df(spark, values, dtype):
    return create_local_df(spark, list(enumerate(values)), f"id int, x {dtype}")


@pytest.fixture(params=["listed", "joined"])
def either_coding(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(encoding, "MAX_LISTED_VALUES", 1)


def test_label_encode_uses_code_point_order_with_unseen_values_last(
    spark, either_coding
):
    encoded_df, encoder = label_encode(
        make_indexed_df(spark, ["b", "B", "10", "2", "a", "", "a", None], "string")
    )
    assert column(encoded_df, "x") == [5, 3, 1, 2, 4, 0, 4, 4]
    assert column(
        encoder.encode(make_indexed_df(spark, ["new", None], "string")), "x"
    ) == [6, 4]
    assert column(encoder.mapping(spark), "value", order="code") == [
        "",
        "10",
        "2",
        "B",
        "a",
        "b",
    ]


def test_label_encode_join_count_is_independent_of_column_count(spark):
    n_joins = []
    for n_columns in (2, 12):
        rows = [
            (i, *(f"{(i + k) % 70:02}" if i else None for k in range(n_columns)))
            for i in range(71)
        ]
        schema = ", ".join(["id int", *(f"x{k} string" for k in range(n_columns))])
        encoded_df, encoder = label_encode(
            create_local_df(spark, rows + rows[:1], schema)
        )
        n_joins.append(get_physical_plan(encoded_df).count("Join type"))
        assert_rows_equal(
            encoded_df,
            [(i, *(int(text or 0) for text in texts)) for i, *texts in rows + rows[:1]],
        )
    assert n_joins == [2, 2]
    assert_rows_equal(
        encoder.encode(create_local_df(spark, [(0, *["new"] * 12)], schema)),
        [(0, *[70] * 12)],
    )


def test_long_and_wide_preprocessors_match_on_unseen_rows(spark):
    def make_wide_and_long_dfs(rows):
        wide_df = create_local_df(
            spark, rows, "id int, x double, kind string, empty double"
        )
        cells = (
            F.struct(
                F.lit(name).alias("feature"),
                wide_df[name].cast("string").alias("value"),
            )
            for name in feature_cols
        )
        return wide_df, wide_df.select("id", F.array(*cells).alias("cells"))

    feature_cols = ["x", "kind", "empty"]
    categories = [None, "b", "10", "9"]
    wide_df, long_df = make_wide_and_long_dfs(
        [(i, 1e6 + i**2 if i % 4 else None, categories[i % 4], None) for i in range(11)]
    )
    unseen_wide_df, unseen_long_df = make_wide_and_long_dfs(
        [(0, None, None, None), (1, 5.0, "new", 3.0), (2, 1e6, "9", None)]
    )
    expected = Preprocessor.fit(wide_df, feature_cols).transform(unseen_wide_df)
    actual = LongFormatPreprocessor.fit(long_df, feature_cols).transform(unseen_long_df)
    assert_rows_equal([(row.id, *row.scores) for row in actual.collect()], expected)


def test_label_encode_handles_boolean_and_all_null_columns(spark):
    df = create_local_df(
        spark, [(0, True, None), (1, False, None)], "id int, flag boolean, empty string"
    )
    assert_rows_equal(label_encode(df)[0], [(0, 1, 0), (1, 0, 0)])


def test_frequency_encode_treats_null_as_category(spark):
    assert column(
        frequency_encode(
            make_indexed_df(spark, ["a", None, "b", None], "string"), "x", "n"
        ),
        "n",
    ) == [1, 2, 1, 2]


@pytest.mark.parametrize(
    "values, expected",
    [([10.0, 20.0, None, nan], [0.5, 1, 0, 0]), ([7.0, 7.0], [0, 0]), ([], [])],
)
def test_minmax_scale_treats_missing_values_as_zero(spark, values, expected):
    assert (
        column(minmax_scale(make_indexed_df(spark, values, "double"), ["x"]), "x")
        == expected
    )


@pytest.mark.parametrize(
    "values, expected", [([1.0, 3.0], [-1, 1]), ([0.1] * 7, [0] * 7), ([], [])]
)
def test_standard_scale_uses_population_stddev(spark, values, expected):
    assert (
        column(standard_scale(make_indexed_df(spark, values, "double"), ["x"]), "x")
        == expected
    )


def test_median_split_flags_only_values_strictly_above_median(spark):
    flagged = median_split(
        make_indexed_df(spark, [1.0, 2.0, 2.0, 3.0, nan, None], "double"),
        "x",
        "median",
        "flag",
    )
    assert column(flagged, "flag") == [0, 0, 0, 1, 0, 0]
    assert_rows_equal(
        median_split(make_indexed_df(spark, [None], "double"), "x", "median", "flag"),
        [(0, None, None, 0)],
    )


def test_target_prefers_churn_and_features_exclude_key(spark):
    df = create_local_df(spark, [], "id int, churnlabel int, age int, churn int")
    assert (resolve_target(df), resolve_target(df.drop("churn"))) == (
        "churn",
        "churnlabel",
    )
    assert select_features(df, "churn", ["id"]) == ["churnlabel", "age"]
    with pytest.raises(KeyError, match="churn or churnlabel"):
        prepare_for_modeling(df.select("age"))


def test_leakage_check_rejects_columns_by_exact_name(spark):
    check_leakage(["med_diabetes", "Smoker"])
    with pytest.raises(ValueError, match="diabetes, smoker$"):
        prepare_for_modeling(
            create_local_df(spark, [], "smoker int, age int, diabetes int, churn int")
        )


def test_validate_target_truncates_decimals_and_rejects_invalid_values(spark):
    assert column(
        validate_target(make_indexed_df(spark, [" 1 ", "2.9", "0"], "string"), "x"), "x"
    ) == [1, 2, 0]
    with pytest.raises(ValueError, match="^2 value"):
        prepare_for_modeling(
            make_indexed_df(spark, ["1", "left", "stayed"], "string").toDF(
                "age", "churn"
            )
        )
    assert column(
        validate_target(make_indexed_df(spark, [-(2**31) - 0.5], "double"), "x"), "x"
    ) == [-(2**31)]
    for overflow_df in (
        make_indexed_df(spark, ["1e10", "0", "-2147483649"], "string"),
        spark.range(2**31 - 1, 2**31 + 2).toDF("x"),
    ):
        with pytest.raises(ValueError, match="^2 value.* 32 bits"):
            validate_target(overflow_df, "x")


def test_missing_features_are_reported_before_missing_targets(spark):
    df = create_local_df(
        spark,
        [(nan, None, 1, None), (None, 1, 1, 0)],
        "a double, b int, c int, churn int",
    )
    with pytest.raises(ValueError, match="^3 feature"):
        require_no_missing_values(df, ["a", "b", "c"], "churn")
    with pytest.raises(ValueError, match="^1 target"):
        require_no_missing_values(df, ["c"], "churn")


def test_prepare_for_modeling_imputes_encodes_and_scales_features(spark):
    rows = [(7, 1, "a", 1), (8, 3, "b", 1), (9, None, "b", None), (10, None, "a", 0)]
    prepared = prepare_for_modeling(
        create_local_df(spark, rows, "id int, x int, tier string, churn int"), ["id"]
    )
    sqrt2 = 2**0.5
    assert prepared.features == ["x", "tier"]
    assert_rows_equal(
        prepared.rows,
        [
            (7, -sqrt2, -1.0, 1),
            (8, sqrt2, 1.0, 1),
            (9, 0.0, 1.0, 1),
            (10, 0.0, -1.0, 0),
        ],
    )


def test_held_out_rows_do_not_affect_fitted_statistics(spark):
    df = create_local_df(
        spark,
        [(0, 1, 5, 0), (1, 3, 5, 1), (2, 1_000, 8, 1)],
        "id int, x int, fixed int, churn int",
    )
    prepared = prepare_for_modeling(df, ["id"], fit_on=df.filter("id < 2"))
    assert_rows_equal(
        prepared.rows, [(0, -1.0, 0.0, 0), (1, 1.0, 0.0, 1), (2, 998.0, 3.0, 1)]
    )


def test_preprocessor_save_load_round_trip(spark, tmp_path, either_coding):
    df = spark.range(20).select(
        "id",
        (F.col("id") / 3).alias("x"),
        (F.col("id") % 3).cast("string").alias("kind"),
    )
    unseen_df = create_local_df(
        spark,
        [(0, None, None), (1, 2.0, "new"), (2, 1.0, "2")],
        df.schema.simpleString(),
    )
    fitted = Preprocessor.fit(df, ["kind", "x"])
    fitted.save(spark, str(tmp_path))
    loaded = Preprocessor.load(spark, str(tmp_path))
    assert (loaded.features, loaded.medians, loaded.scales) == (
        fitted.features,
        fitted.medians,
        fitted.scales,
    )
    assert_rows_equal(loaded.transform(unseen_df), fitted.transform(unseen_df))
