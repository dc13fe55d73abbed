"""Read source files with differing headers into one table per dataset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.numbers import to_number
from lapsewise.functions.text import strict_name
from lapsewise.operators.columns import meets_numeric_threshold
from lapsewise.operators.joins import lookup_join
from lapsewise.runtime import checkpoint
from lapsewise.sources.csv_files import field_value
from lapsewise.sources.decoding import decode_tables, rejected_files, explode_records
from lapsewise.sources.register import FILE_COLUMNS

RECORD_KEY = ("file_id", "record_no")
HANDBOOK = "handbook"
LABELLED = "labelled"


@dataclass(frozen=True)
class DatasetSpec:
    """A dataset's file format and its numeric and text columns, named as normalized by ``strict_name``."""

    name: str
    in_csv: bool
    numbers: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()


POLICYHOLDERS = DatasetSpec(
    "policyholders",
    in_csv=True,
    numbers=("age", "weight_kg", "height_m", "income_lpa"),
    texts=("smoker", "city", "occupation", "agent_note"),
)
MEDICAL = DatasetSpec(
    "medical",
    in_csv=True,
    numbers=(
        "age",
        "diabetes",
        "bloodpressureproblems",
        "anytransplants",
        "anychronicdiseases",
        "height",
        "weight",
        "knownallergies",
        "historyofcancerinfamily",
        "numberofmajorsurgeries",
        "premiumprice",
    ),
)
PLANS = DatasetSpec(
    "plans",
    in_csv=False,
    texts=(
        "age",
        "oi",
        "monthly_premium",
        "pre_existing_conditions",
        "policy_tier_encoded",
        "provider_type_encoded",
        "recommended_policy",
        "policy_tier",
        "deductible",
    ),
)
RECORD_DATASETS = (POLICYHOLDERS, MEDICAL, PLANS)


@dataclass(frozen=True)
class Delivery:
    """The decoded files of one dataset."""

    dataset: DatasetSpec
    blocks: DataFrame

    def fields(self) -> DataFrame:
        """Return one row per record, keyed by ``file_id`` and 1-based ``record_no``, with each column's raw text.

        Each column maps to the leftmost field whose normalized header matches its name, or is null if none does.
        """
        columns = self.dataset.numbers + self.dataset.texts
        # Headers are matched once per block, not once per record.
        column_indices = F.array(
            *(F.array_position("names", column) - 1 for column in columns)
        ).cast("array<int>")
        indexed_blocks = self.blocks.withColumn(
            "names", F.transform("header", strict_name)
        ).withColumn("places", column_indices)
        values = (
            F.get("fields", F.get("places", i)).alias(column)
            for i, column in enumerate(columns)
        )
        return explode_records(indexed_blocks).select(*RECORD_KEY, *values)

    def records(self) -> DataFrame:
        """Return ``fields`` with numeric columns parsed and missing values set to null according to the file format."""
        dataset = self.dataset
        typed_df = self.fields().withColumns(
            {column: to_number(column) for column in dataset.numbers}
        )
        if dataset.in_csv:
            return typed_df.withColumns(
                {column: field_value(column) for column in dataset.texts}
            )
        return _nullify_non_numeric_values(typed_df, dataset.texts)

    def rejected(self) -> DataFrame:
        """Return the files that were rejected and therefore produced no records."""
        return rejected_files(self.blocks)

    def files(self) -> DataFrame:
        """Return one row per file with its ``status`` and ``n_records``."""
        n_records = F.coalesce(F.sum(F.array_size("rows")), F.lit(0))
        return self.blocks.groupBy(*FILE_COLUMNS, "status").agg(
            n_records.alias("n_records")
        )


def expects_csv() -> Column:
    """Return true if a file's dataset is delivered as CSV, false if as workbooks, and null if it is unknown."""
    dataset = F.col("dataset")
    is_csv_dataset = dataset.isin(POLICYHOLDERS.name, MEDICAL.name, LABELLED)
    return F.when(is_csv_dataset, True).when(dataset.isin(PLANS.name, HANDBOOK), False)


def filter_by_datasets(df: DataFrame, *datasets: str) -> DataFrame:
    """Return the rows that belong to the named datasets."""
    return df.filter(F.col("dataset").isin(*datasets))


def read_deliveries(
    manifest: DataFrame, datasets: Sequence[DatasetSpec]
) -> list[Delivery]:
    """Decode only the files of the given datasets, in a single pass over the manifest."""
    csv_datasets = [dataset.name for dataset in datasets if dataset.in_csv]
    has_mixed_formats = 0 < len(csv_datasets) < len(datasets)
    files = filter_by_datasets(manifest, *(dataset.name for dataset in datasets))
    blocks = decode_tables(
        files,
        as_csv=(
            F.col("dataset").isin(csv_datasets)
            if has_mixed_formats
            else bool(csv_datasets)
        ),
    )
    return [
        Delivery(dataset, filter_by_datasets(blocks, dataset.name))
        for dataset in datasets
    ]


def _nullify_non_numeric_values(
    records: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Replace non-numeric values with null in columns that are mostly numeric within their workbook."""
    if not columns:
        return records
    parsed_numbers = [to_number(column) for column in columns]
    numeric_flags = F.array(
        *(
            meets_numeric_threshold(F.count(number), F.count("*"))
            for number in parsed_numbers
        )
    )
    flags_by_file = checkpoint(
        records.groupBy("file_id").agg(numeric_flags.alias("is_numeric"))
    )
    cleaned_columns = {
        column: F.when(~F.get("is_numeric", i) | number.isNotNull(), F.col(column))
        for i, (column, number) in enumerate(zip(columns, parsed_numbers))
    }
    return (
        lookup_join(records, flags_by_file, ["file_id"], spread_by=["record_no"])
        .withColumns(cleaned_columns)
        .drop("is_numeric")
    )
