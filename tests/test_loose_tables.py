"""Test reading, cleaning and combining files with unknown schemas against brute-force reference results."""

import statistics
from pathlib import Path

import pytest

from lapsewise.plans import deliveries, preparation, quality
from lapsewise.sources.versions import read_published
from tests import brute_force
from tests.brute_force import (
    column_type,
    extract_csv_columns,
    normalize_header,
    mode,
    number,
    get_readable_files,
    strict,
)
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module", params=["odd_tables", "small_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def iter_readable_files(tables, is_csv):
    for register in ("source_files", "partner_files"):
        if Path(tables, f"{register}.parquet").exists():
            for file_id, parsed in get_readable_files(
                brute_force.parse_register_files(tables, register), is_csv
            ):
                yield (register, file_id), parsed


def typed(values):
    """Convert a column's values to (number, text) pairs based on its inferred type."""
    dtype = column_type(values)
    if dtype in ("integer", "double"):
        return [(number(value), None) for value in values]
    return [(None, value.lower() if dtype == "boolean" else value) for value in values]


def test_read_any_csv_infers_schema_per_file(spark, tables):
    expected = [
        (*file_key, record_no, position, strict(header), dtype, *value)
        for file_key, rows in iter_readable_files(tables, is_csv=True)
        for position, (header, values) in enumerate(
            zip(rows[0], extract_csv_columns(rows)), start=1
        )
        for dtype in [column_type(values)]
        for record_no, value in enumerate(typed(values), start=1)
    ]
    assert_rows_equal(deliveries.read_any_csv(spark, tables), expected)


def test_read_any_workbook_infers_numeric_columns_per_file(spark, tables):
    expected = []
    for file_key, sheets in iter_readable_files(tables, is_csv=False):
        rows = [
            {cell[0]: cell[3] for cell in row}
            for row in next(iter(sheets.values()), [])
            if row
        ]
        for col_idx in range(max(rows[0]) + 1 if rows else 0):
            values = [row.get(col_idx, "") for row in rows[1:]]
            is_numeric = 5 * sum(
                number(value) is not None for value in values
            ) > 4 * len(values)
            for record_no, value in enumerate(values, start=1):
                cell = (number(value), None) if is_numeric else (None, value)
                expected.append(
                    (
                        *file_key,
                        record_no,
                        col_idx + 1,
                        strict(rows[0].get(col_idx, "")),
                        is_numeric,
                        *cell,
                    )
                )
    assert_rows_equal(deliveries.read_any_workbook(spark, tables), expected)


def test_clean_any_csv_deduplicates_and_imputes_per_file(
    spark, tables, tmp_path, no_broadcast
):
    expected_cells = []
    expected_audit = []
    null_cell = (None, None)
    for file_key, rows in iter_readable_files(tables, is_csv=True):
        columns = list(map(typed, extract_csv_columns(rows)))
        deduped = {
            record: record_no
            for record_no, record in reversed(list(enumerate(zip(*columns), start=1)))
        }
        for col_idx, header in enumerate(rows[0]):
            values = [record[col_idx] for record in deduped]
            numbers, texts = (
                [value[i] for value in values if value[i] is not None] for i in (0, 1)
            )
            fill_value = (
                statistics.fmean(numbers) if numbers else None,
                mode(texts) if texts else None,
            )
            imputed = [fill_value if value == null_cell else value for value in values]
            for record_no, old, new in zip(deduped.values(), values, imputed):
                expected_cells.append(
                    (
                        *file_key,
                        record_no,
                        col_idx + 1,
                        normalize_header(header),
                        *new,
                        new != old,
                    )
                )
            counts = (
                len(rows) - 1,
                len(deduped),
                len(rows) - 1 - len(deduped),
                columns[col_idx].count(null_cell),
                imputed.count(null_cell),
            )
            expected_audit.append(
                (*file_key, col_idx + 1, normalize_header(header), *counts, *fill_value)
            )
    assert_rows_equal(
        quality.clean_any_csv(spark, tables, str(tmp_path)), expected_cells
    )
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/csv_cleaning_audit"), expected_audit
    )


def test_read_any_workbook_returns_wide_table_for_single_file(spark, odd_tables):
    df = deliveries.read_any_workbook(spark, odd_tables, file_id=130)
    assert df.filter("record_no = 2").first().asDict() == {
        "record_no": 2,
        "age": None,
        "oi": -1.0,
        "_3": "",
        "monthly_premium": 900.0,
        "age_5": "99",
        "recommended_policy": "solo",
        "deductible": "waived",
    }
    assert dict(df.dtypes)["age"] == "double"
    with pytest.raises(KeyError, match="170"):
        deliveries.read_any_workbook(spark, odd_tables, file_id=170)


def test_reads_source_and_partner_files_from_directories(spark, tmp_path):
    file_contents = {
        "source_files/x/a.csv": "n\n1\n",
        "partner_files/y/_a.csv": "n\nTrue\n",
        "partner_files/y/b.csv": "",
    }
    for path, text in file_contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text)
    assert_rows_equal(
        deliveries.read_any_csv(spark, str(tmp_path), f"{tmp_path}/out"),
        [
            ("source_files", 1, 1, 1, "n", "integer", 1.0, None),
            ("partner_files", 1, 1, 1, "n", "boolean", None, "true"),
        ],
    )
    rejected_df = read_published(spark, f"{tmp_path}/out/rejected_csv_files")
    assert_rows_equal(
        rejected_df,
        [("partner_files", 2, "y", "y/b.csv", "unreadable", "there is no header")],
    )


def compute_z_scores(values):
    non_null = [value for value in values if value is not None]
    if all(number(value) is not None for value in non_null):
        median = statistics.median(map(number, non_null)) if non_null else 0.0
        encoded = [median if value is None else number(value) for value in values]
    else:
        categories = sorted(set(non_null))
        mode_value = mode(non_null)
        encoded = [
            categories.index(mode_value if value is None else value) for value in values
        ]
    mean = statistics.fmean(encoded)
    stddev = statistics.pstdev(encoded)
    return [(value - mean) / stddev if stddev else 0.0 for value in encoded]


def test_combines_1500_features_and_rejects_extract_with_out_of_range_target(
    spark, tmp_path
):
    def make_value(feature_idx, record_idx):
        return (
            None
            if (feature_idx + record_idx) % 7 == 0
            else f"{'w' * (feature_idx % 2)}{feature_idx * record_idx % 11}"
        )

    feature_ranges = {1: range(1_000), 2: range(700, 1_500)}
    (tmp_path / "in/labelled").mkdir(parents=True)
    for file_id, feature_range in feature_ranges.items():
        records = [
            [*(make_value(i, 4 * file_id + n) or "" for i in feature_range), str(n % 2)]
            for n in range(4)
        ]
        lines = [[*(f"f{i}" for i in feature_range), "churn"], *records]
        (tmp_path / f"in/labelled/{file_id}.csv").write_text(
            "\n".join(map(",".join, lines))
        )
    (tmp_path / "in/labelled/3.csv").write_text("other,churn\n1,1e10\n")

    keys = [(file_id, n) for file_id in feature_ranges for n in range(4)]
    expected = []
    for i in range(1_500):
        z_scores = compute_z_scores(
            [
                make_value(i, 4 * file_id + n) if i in feature_ranges[file_id] else None
                for file_id, n in keys
            ]
        )
        expected += [
            (file_id, n + 1, f"f{i}", z_score, n % 2)
            for (file_id, n), z_score in zip(keys, z_scores)
        ]
    assert_rows_equal(
        preparation.training_table_from_extracts(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        ),
        expected,
    )
    rejected_df = read_published(spark, f"{tmp_path}/out/extracts_left_out")
    assert_rows_equal(rejected_df.select("file_id", "status"), [(3, "huge_target")])
    files = [
        file.read_text().splitlines()
        for file in tmp_path.glob("out/pooled_training_table/*.csv")
    ]
    assert sum(len(lines) - 1 for lines in files) == 8
    assert {line.count(",") for lines in files for line in lines} == {1_500}
