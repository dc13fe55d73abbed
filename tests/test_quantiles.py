from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewise.operators import quantiles
from lapsewise.operators.profiling import (
    NumericSummary,
    attach_summary,
    numeric_summary,
)
from lapsewise.operators.quantiles import exact_quantiles, grouped_quantile
from lapsewise.runtime import create_local_df
from tests.comparing import assert_rows_equal

_RNG = np.random.default_rng(3)
EDGE_CASE_COLUMNS = {
    "normal": _RNG.normal(size=3_000),
    "crowded": 1 + np.arange(3_000) * 2.0**-52,
    "outliers": np.concatenate(
        [_RNG.uniform(20, 20.0001, 2_996), [1e300, -1e300, 5e-324, 20.3]]
    ),
    "hot_value": np.concatenate(
        [np.full(1_000, 0.5), _RNG.uniform(0.499, 0.501, 2_000)]
    ),
    "signs": _RNG.choice([-2.0, -0.0, 0.0, 2.0], 3_000),
    "two_far_halves": np.repeat([1.0, 1e6], 1_500),
}


@pytest.mark.parametrize("sortable", [2, 200_000])
@pytest.mark.parametrize("share", [0, 0.5, 0.9, 1])
def test_quantiles_are_exact_with_and_without_range_refinement(
    spark, monkeypatch, sortable, share
):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", sortable)
    df = create_local_df(
        spark,
        zip(*EDGE_CASE_COLUMNS.values()),
        ", ".join(f"{name} double" for name in EDGE_CASE_COLUMNS),
    )
    actual = exact_quantiles(
        df, {name: F.col(name) for name in EDGE_CASE_COLUMNS}, share
    )
    for name, values in EDGE_CASE_COLUMNS.items():
        lower, upper = (
            np.quantile(values, share, method=method) for method in ("lower", "higher")
        )
        assert lower <= actual[name] <= upper
        assert actual[name] == pytest.approx(np.quantile(values, share), rel=1e-12)


def test_exact_quantiles_ignore_null_and_non_finite_values(spark):
    df = create_local_df(
        spark,
        [(x, None) for x in (1.0, 2.0, 3.0, 10.0, None, nan, inf, -inf)],
        "x double, y int",
    )
    assert exact_quantiles(df, {"y": F.col("y"), "x": F.col("x")}, 0.5) == {
        "y": None,
        "x": 2.5,
    }


def test_rejects_quantile_outside_unit_interval(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(1), {"id": F.col("id")}, 90)


def test_quantiles_per_group(spark):
    groups = {**EDGE_CASE_COLUMNS, "single": [4.0], None: [1.0, 2.0]}
    rows = [(group, float(x)) for group, values in groups.items() for x in values] + [
        ("single", nan),
        ("none", None),
    ]
    actual = grouped_quantile(
        create_local_df(spark, rows, "g string, x double"), "x", 0.9, ["g"], "p90"
    )
    assert_rows_equal(
        actual,
        [(group, float(np.quantile(values, 0.9))) for group, values in groups.items()],
    )


def test_numeric_summary_uses_population_stddev(spark):
    df = create_local_df(spark, [(1,), (2,), (3,), (10,), (None,)], "x int")
    assert numeric_summary(df, {"x": F.col("x")})["x"] == pytest.approx(
        NumericSummary(4, 4.0, 3.5355339, 7.9)
    )


def test_attach_summary_defaults_to_zero_for_empty_input(spark):
    actual = attach_summary(spark.range(2), spark.range(0), "id", "market_")
    assert actual.columns == ["id", "market_mean", "market_std", "market_p90"]
    assert_rows_equal(actual, [(0, 0.0, 0.0, 0.0), (1, 0.0, 0.0, 0.0)])
