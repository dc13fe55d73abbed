"""Exact quantiles for columns of any size.

Spark's ``median`` and ``percentile`` collect every distinct value of a group in one task. This module
searches a whole column by histogram refinement instead: count the values per bin, find the bin containing
the target rank, and repeat within that bin until it is small enough to sort. Each pass shuffles a bounded
number of bins. Low-cardinality data takes one pass, and a trillion distinct values about four.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.names import to_columns
from lapsewise.functions.numbers import finite_or_null
from lapsewise.operators.ordering import add_running_totals
from lapsewise.runtime import array_literal, checkpoint

BINS_PER_DOUBLING = 32
BINS_PER_REFINEMENT = 2_048
MAX_SORTED_VALUES = 200_000


class _Bin(NamedTuple):
    low: float
    high: float
    size: int


class _RankSearch(NamedTuple):
    """The state of a search for the value at a 0-based rank within one histogram bin of a column."""

    column: str
    within: _Bin
    rank: int

    @property
    def value(self) -> float | None:
        """The value at this rank if the bin's minimum or maximum determines it, else None."""
        if self.rank == 0 or self.within.low == self.within.high:
            return self.within.low
        return self.within.high if self.rank == self.within.size - 1 else None

    @property
    def needs_zoom(self) -> bool:
        """Whether the search is unresolved and its bin is still too large to sort."""
        return self.value is None and self.within.size > MAX_SORTED_VALUES


def exact_quantiles(
    df: DataFrame, values: Mapping[str, Column], share: float
) -> dict[str, float | None]:
    """Return each named expression's value at 0-based rank ``share * (n - 1)``, with linear interpolation.

    Null, NaN and infinite values are ignored, and an expression with no values maps to None. All
    expressions are computed in the same passes over ``df``.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"A quantile's share lies between 0 and 1, not at {share}.")
    if not values:
        return {}

    # Project first: inside a generator, Spark would re-evaluate an expression at every reference.
    df = df.select(
        *(
            value.cast("double").alias(f"value{i}")
            for i, value in enumerate(values.values())
        )
    )
    values = dict(zip(values, to_columns(df.columns)))

    # Logarithmic bins do not need the range up front and are robust to outliers.
    value = F.col("value")
    magnitude = F.floor(F.log2(F.abs(value)) * BINS_PER_DOUBLING)
    histograms = _histograms(df, list(values.values()), [value < 0, magnitude])

    searches, fractions = [], {}
    for name, bins in zip(values, histograms):
        if bins:
            rank = share * (sum(b.size for b in bins) - 1)
            fractions[name] = rank % 1
            searches += [
                _locate_rank(name, bins, math.floor(rank)),
                _locate_rank(name, bins, math.ceil(rank)),
            ]
    while any(search.needs_zoom for search in searches):
        searches = _refine_searches(df, values, searches)
    rank_values = _resolve_searches(df, values, searches)

    quantiles = dict.fromkeys(values)
    for (name, fraction), lower, upper in zip(
        fractions.items(), rank_values[::2], rank_values[1::2]
    ):
        quantiles[name] = (
            lower if lower == upper else lower * (1 - fraction) + upper * fraction
        )
    return quantiles


def grouped_quantile(
    df: DataFrame, column: str, share: float, by: Sequence[str], name: str
) -> DataFrame:
    """Return the exact quantile, as column ``name``, for each ``by`` group that has finite values.

    Scales to both many groups and very large groups: equal values are pre-aggregated into counts, and
    the cumulative counts of a large group are computed across several tasks.
    """
    finite_df = df.select(
        *to_columns(by), finite_or_null(column).alias("_value")
    ).filter(F.col("_value").isNotNull())
    counts = checkpoint(
        finite_df.groupBy(*to_columns(by), "_value").agg(F.count("*").alias("_n"))
    )

    rank = (F.col("_n_total") - 1) * float(share)
    running_count = F.col("_n_running")
    neighbours = add_running_totals(counts, ["_n"], ["_value"], by).filter(
        (running_count > F.floor(rank)) & (running_count - F.col("_n") <= F.ceil(rank))
    )
    lower, upper = F.min("_value"), F.max("_value")
    return neighbours.groupBy(*to_columns(by)).agg(
        (lower + (upper - lower) * F.max(rank % 1)).alias(name)
    )


def _refine_searches(
    df: DataFrame, values: Mapping[str, Column], searches: list[_RankSearch]
) -> list[_RankSearch]:
    """Narrow each search that needs refinement to one equal-width sub-bin of its bin, in a single pass."""
    targets = list(
        dict.fromkeys((s.column, s.within) for s in searches if s.needs_zoom)
    )
    low = F.get(array_literal((b.low for _, b in targets), "double"), F.col("probe"))
    width = F.get(
        array_literal((b.high - b.low for _, b in targets), "double"), F.col("probe")
    )
    bin_id = F.floor((F.col("value") - low) / width * BINS_PER_REFINEMENT)
    sub_bins = dict(
        zip(
            targets,
            _histograms(
                df,
                [_value_within_bin(values[name], b) for name, b in targets],
                [bin_id],
            ),
        )
    )
    return [
        (
            _locate_rank(s.column, sub_bins[s.column, s.within], s.rank)
            if s.needs_zoom
            else s
        )
        for s in searches
    ]


def _resolve_searches(
    df: DataFrame, values: Mapping[str, Column], searches: list[_RankSearch]
) -> list[float]:
    """Return the value for each search, sorting the small bins of unresolved searches in a single pass."""
    results = {search: search.value for search in searches}
    pending = [search for search, result in results.items() if result is None]
    if pending:
        rank = F.get(
            array_literal((search.rank for search in pending), "int"), F.col("probe")
        )
        bins = _unpivot_values(
            df,
            [
                _value_within_bin(values[search.column], search.within)
                for search in pending
            ],
        ).groupBy("probe")
        resolved_df = bins.agg(F.get(F.sort_array(F.collect_list("value")), rank))
        results.update(
            {pending[index]: result for index, result in resolved_df.collect()}
        )
    return [results[search] for search in searches]


def _value_within_bin(value: Column, bounds: _Bin) -> Column:
    number = value.cast("double")
    return F.when(number.between(bounds.low, bounds.high), number)


def _unpivot_values(df: DataFrame, exprs: list[Column]) -> DataFrame:
    """Unpivot ``exprs`` to one row per finite ``value``, with the expression's index in ``probe``."""
    unpivoted = df.select(
        F.posexplode(F.array(*(expr.cast("double") for expr in exprs))).alias(
            "probe", "value"
        )
    )
    return unpivoted.filter(F.abs("value") < math.inf)


def _histograms(
    df: DataFrame, exprs: list[Column], bin_key: list[Column]
) -> list[list[_Bin]]:
    """Return the non-empty bins of each expression's finite values, in ascending order."""
    bin_counts = (
        _unpivot_values(df, exprs)
        .groupBy("probe", *bin_key)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("size"),
        )
    )
    histograms = [[] for _ in exprs]
    for index, *bin_stats in bin_counts.select(
        "probe", "low", "high", "size"
    ).collect():
        histograms[index].append(_Bin(*bin_stats))
    return [sorted(bins) for bins in histograms]


def _locate_rank(column: str, bins: list[_Bin], rank: int) -> _RankSearch:
    for candidate in bins:
        if rank < candidate.size:
            return _RankSearch(column, candidate, rank)
        rank -= candidate.size
    raise RuntimeError(
        f"The values of {column} changed between passes; checkpoint the input first."
    )
