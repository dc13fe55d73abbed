"""Label encoding and frequency encoding of categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.names import as_column
from lapsewise.functions.text import UNKNOWN
from lapsewise.operators.columns import numeric_columns, columns_except
from lapsewise.operators.imputation import most_frequent, value_counts
from lapsewise.operators.joins import lookup_join
from lapsewise.operators.ordering import add_running_totals
from lapsewise.runtime import array_literal, checkpoint, create_local_df

# Columns within both limits are encoded with an inline expression; all others use a lookup join.
MAX_LISTED_VALUES = 64
MAX_INLINE_CATEGORY_BYTES = 16_384

CODES_SCHEMA = "column_name string, value string, code bigint"

_ROW = "_row"
_NAME = "_name"
_VALUE = "_value"
_CODES = "_codes"


class CategoryStats(NamedTuple):
    """A column's mode, its cardinality, and its sorted distinct values if they are small enough to inline."""

    mode: str
    size: int
    listed: list[str] | None


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes each value, cast to string, as its 0-based rank in code point order.

    Nulls are encoded as the mode. Values not seen during fitting get the next unused
    code. ``table`` is the lookup table for columns whose categories are too large to inline.
    """

    columns: dict[str, CategoryStats]
    table: DataFrame | None = None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> LabelEncoder:
        """Fit the encoder on ``columns`` in a single pass over ``df``."""
        if not columns:
            return cls({})
        counts_df = checkpoint(value_counts(df, columns))
        fits_inline = (F.count("*") <= MAX_LISTED_VALUES) & (
            F.sum(F.octet_length("value")) <= MAX_INLINE_CATEGORY_BYTES
        )
        summary_rows = (
            counts_df.groupBy("column_name")
            .agg(most_frequent(), F.count("*"), fits_inline)
            .collect()
        )

        is_inline = F.col("column_name").isin(
            [name for name, _, _, can_inline in summary_rows if can_inline]
        )
        inline_df = (
            counts_df.filter(is_inline)
            .groupBy("column_name")
            .agg(F.sort_array(F.collect_list("value")))
        )
        inline_values = dict(inline_df.collect())
        column_stats = dict.fromkeys(columns, CategoryStats(UNKNOWN, 1, [UNKNOWN]))
        column_stats.update(
            {
                name: CategoryStats(mode, size, inline_values.get(name))
                for name, mode, size, _ in summary_rows
            }
        )
        if len(inline_values) == len(summary_rows):
            return cls(column_stats)

        values_df = counts_df.filter(~is_inline).select(
            "column_name", "value", F.lit(1).alias("one")
        )
        ranked_df = add_running_totals(
            values_df, ["one"], order=["value"], by=["column_name"]
        )
        code = (F.col("one_running") - 1).alias("code")
        return cls(
            column_stats, checkpoint(ranked_df.select("column_name", "value", code))
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column of ``df`` with its codes. All columns in ``table`` share a single lookup join."""
        values = {
            name: F.coalesce(as_column(name).cast("string"), F.lit(stats.mode))
            for name, stats in self.columns.items()
        }
        lookup_values = {
            name: value
            for name, value in values.items()
            if self.columns[name].listed is None
        }
        codes = {
            name: F.get(_CODES, position) for position, name in enumerate(lookup_values)
        }
        for name in values.keys() - lookup_values.keys():
            position = F.array_position(
                array_literal(self.columns[name].listed, "string"), values[name]
            )
            codes[name] = F.when(position > 0, position - 1)
        encoded_cols = {
            name: F.coalesce(codes[name], F.lit(self.columns[name].size).cast("long"))
            for name in values
        }
        return (
            (self._with_codes(df, lookup_values) if lookup_values else df)
            .withColumns(encoded_cols)
            .drop(_CODES)
        )

    def mapping(self, spark: SparkSession) -> DataFrame:
        """Return the value-to-code mapping for every fitted column."""
        rows = [
            (name, value, code)
            for name, stats in self.columns.items()
            for code, value in enumerate(stats.listed or ())
        ]
        inline_df = create_local_df(spark, rows, CODES_SCHEMA)
        return inline_df if self.table is None else inline_df.unionByName(self.table)

    def _with_codes(self, df: DataFrame, values: dict[str, Column]) -> DataFrame:
        """Add an array column with the codes of ``values``. Multiple columns are unpivoted and looked up together."""
        lookup_df = self.table.toDF(_NAME, _VALUE, _CODES)
        join_keys = [_NAME, _VALUE]
        key_structs = [
            F.struct(F.lit(name).alias(_NAME), value.alias(_VALUE))
            for name, value in values.items()
        ]
        if len(key_structs) == 1:
            codes_df = lookup_join(
                df.select("*", F.inline(F.array(*key_structs))), lookup_df, join_keys
            )
            return codes_df.withColumn(_CODES, F.array(_CODES)).drop(*join_keys)
        # Checkpoint to materialize the nondeterministic row IDs, which could otherwise differ between the two reads.
        indexed_df = checkpoint(df.withColumn(_ROW, F.monotonically_increasing_id()))
        unpivoted_df = indexed_df.select(
            _ROW, F.posexplode(F.array(*key_structs))
        ).select(_ROW, "pos", "col.*")
        ordered_codes = F.sort_array(F.collect_list(F.struct("pos", _CODES)))[
            _CODES
        ].alias(_CODES)
        codes_df = (
            lookup_join(unpivoted_df, lookup_df, join_keys, [_ROW])
            .groupBy(_ROW)
            .agg(ordered_codes)
        )
        return indexed_df.join(codes_df, _ROW).drop(_ROW)


def label_encode(
    df: DataFrame, columns: Sequence[str] | None = None
) -> tuple[DataFrame, LabelEncoder]:
    """Label-encode ``columns`` (default: all non-numeric columns) and return the result with the fitted encoder."""
    encoder = LabelEncoder.fit(
        df, columns_except(df, numeric_columns(df)) if columns is None else columns
    )
    return encoder.encode(df), encoder


def value_frequencies(df: DataFrame, column: str, name: str) -> DataFrame:
    """Count the rows for each value of ``column``, including null, as ``name``. Also supports streaming."""
    return df.groupBy(as_column(column)).agg(F.count("*").alias(name))


def frequency_encode(
    df: DataFrame, column: str, name: str, spread_by: Sequence[str] | None = None
) -> DataFrame:
    """Add a column ``name`` with the frequency of each row's ``column`` value.

    Aggregating and joining back avoids the skew of a window, which would send a dominant value to a single task.
    """
    return lookup_join(
        df, checkpoint(value_frequencies(df, column, name)), [column], spread_by
    )
