"""The jobs over delivered files against brute force."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapsewise.plans import deliveries, holders, holders_sql, quality
from lapsewise.sources import decoding, folders
from lapsewise.sources.datasets import MEDICAL, PLANS, POLICYHOLDERS
from lapsewise.sources.inspection import dataset_inventory
from lapsewise.sources.register import (
    compute_fingerprint,
    load_manifest,
    manifest_from_paths,
)
from lapsewise.sources.versions import read_published
from tests import brute_force
from tests.brute_force import (
    column_type,
    extract_csv_columns,
    normalize_header,
    number,
    get_readable_files,
    strict,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    largest_partition_share,
)
from tests.made_up_files import DELIVERIES


@pytest.fixture(scope="module", params=["odd_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def files(tables):
    return brute_force.parse_register_files(tables)


@pytest.fixture
def folder(tmp_path) -> Path:
    """The made-up deliveries as plain files."""
    root = tmp_path / "boîte {in} 1"
    for _, path, data in DELIVERIES:
        if data is not None:
            (root / path).parent.mkdir(parents=True, exist_ok=True)
            (root / path).write_bytes(data)
    return root


def test_inventory(spark, tables, files):
    expected = []
    for file in files:
        parsed, shape = file["parsed"], [None] * 5
        if parsed is not None and file["is_csv"]:
            shape[:3] = len(parsed) - 1, len(parsed[0]), "|".join(parsed[0])
        elif parsed is not None:
            shape[3:] = len(parsed), "|".join(
                [str(len(rows)) for rows in parsed.values()][:5]
            )
        status = (
            "missing"
            if file["file_bytes"] is None
            else "unreadable" if parsed is None else "ok"
        )
        kind = "csv" if file["is_csv"] else "workbook"
        expected.append(
            (file["file_id"], file["dataset"], file["file_path"], kind, status, *shape)
        )
    assert_rows_equal(deliveries.source_inventory(spark, tables), expected)


def test_rejected_deliveries(spark, tables, files):
    expected = [
        (file["file_id"], file["file_path"])
        for file in files
        if file["parsed"] is None
        or file["is_csv"] == (file["dataset"] in ("plans", "handbook"))
        or (file["dataset"], file["parsed"]) == ("plans", {})
    ]
    assert_rows_equal(
        deliveries.rejected_deliveries(spark, tables)
        .dropna()
        .select("file_id", "file_path"),
        expected,
    )


@pytest.mark.parametrize(
    "job, dataset",
    [
        (deliveries.read_policyholder_csv, POLICYHOLDERS),
        (deliveries.read_medical_csv, MEDICAL),
        (deliveries.read_plan_workbooks, PLANS),
    ],
)
def test_records(spark, tables, files, job, dataset):
    assert_rows_equal(job(spark, tables), brute_force.records(files, dataset))


def test_each_workbook_votes_on_its_own_columns(spark, odd_tables, no_broadcast):
    plans = deliveries.read_plan_workbooks(spark, odd_tables).collect()
    first = sorted(row for row in plans if row.file_id == 130)
    assert [row.age for row in first] == ["30", None, "25", "61", "45", "52"]
    assert [row.deductible for row in first] == ["500", "waived", "-", "", "1000", ""]
    assert {row.policy_tier for row in first} == {None}
    assert {row.oi for row in plans if row.file_id == 140} == {
        "1",
        "2",
        "3",
        "4",
        "none",
    }
    assert {row.oi for row in plans if row.file_id == 150} == {"2", None}


def test_headers(spark, tables, files):
    expected = [
        (
            file_id,
            position,
            header,
            normalize_header(header),
            strict(header),
            list(map(strict, rows[0])).count(strict(header)) > 1,
        )
        for file_id, rows in get_readable_files(files, is_csv=True)
        for position, header in enumerate(rows[0], start=1)
    ]
    assert_rows_equal(deliveries.normalize_headers(spark, tables), expected)


def test_inferred_schemas(spark, tables, files):
    expected = [
        (
            file_id,
            position,
            header,
            len(values) - values.count(None),
            values.count(None),
            column_type(values),
        )
        for file_id, rows in get_readable_files(files, is_csv=True)
        for position, (header, values) in enumerate(
            zip(rows[0], extract_csv_columns(rows)), start=1
        )
    ]
    assert_rows_equal(deliveries.infer_csv_schemas(spark, tables), expected)


def test_cells_and_sheets(spark, tables, files):
    assert_rows_equal(
        deliveries.workbook_cells(spark, tables), brute_force.cells(files)
    )
    sheets = [
        (file_id, sheet, rank, len(rows))
        for file_id, book in get_readable_files(files, is_csv=False)
        for rank, (sheet, rows) in enumerate(book.items(), start=1)
    ]
    assert_rows_equal(deliveries.workbook_sheet_rows(spark, tables), sheets)


def test_handbook_figures_and_their_summary(spark, tables, files):
    def summary(values):
        return (
            len(values),
            float(np.mean(values)),
            float(np.std(values)),
            float(np.quantile(values, 0.9)),
        )

    figures = brute_force.extract_handbook_figures(files)
    of_all = summary([row[-2] for row in figures])
    of_typed = summary([row[-2] for row in figures if row[-1]])
    assert_rows_equal(deliveries.handbook_numbers(spark, tables), figures)
    assert_rows_equal(
        deliveries.handbook_summary(spark, tables),
        [("all", *of_all), ("typed", *of_typed)],
    )
    people = brute_force.table(tables, "policyholders")
    expected = [
        (person["row_no"], person["age"], person["city"], *of_all[1:])
        for person in people
    ]
    assert_rows_equal(deliveries.attach_handbook_summary(spark, tables), expected)


def test_training_extracts_get_the_first_verdict_that_applies(spark, tables, files):
    expected = []
    for file_id, rows in get_readable_files(files, is_csv=True, dataset="labelled"):
        names, columns = [strict(header) for header in rows[0]], extract_csv_columns(
            rows
        )
        target = next((name for name in ("churn", "churnlabel") if name in names), None)
        bad = missing = None
        if target:
            values = columns.pop(names.index(target))
            bad = sum(v is not None and number(v) is None for v in values)
            missing = values.count(None)
        leaked = sorted(
            set(names)
            & {
                "premium",
                "smoker",
                "diabetes",
                "chronic_disease",
                "pre_existing_conditions",
            }
        )
        gaps = sum(values.count(None) for values in columns)
        faults = {
            "no_target": not target,
            "leakage": leaked,
            "bad_target": bad,
            "incomplete": missing or gaps,
        }
        verdict = next((name for name, applies in faults.items() if applies), "ok")
        expected.append(
            (
                file_id,
                len(rows) - 1,
                target,
                len(columns),
                ",".join(leaked),
                bad,
                missing,
                gaps,
                verdict,
            )
        )
    assert_rows_equal(deliveries.training_file_gate(spark, tables), expected)


def test_cleaning_deliveries_publishes_tables_and_rejected_files(
    spark, tables, files, tmp_path
):
    summary = quality.clean_and_validate_deliveries(spark, tables, str(tmp_path))
    expected = []
    n_files = {
        name: sum(f["dataset"] == name for f in files)
        for name in {f["dataset"] for f in files}
    }
    for dataset in (POLICYHOLDERS, MEDICAL):
        n_read, records = len(
            get_readable_files(files, True, dataset.name)
        ), brute_force.records(files, dataset)
        kept = {record[2:] for record in records}
        filled = sum(
            values.count(None) for values in zip(*kept) if set(values) != {None}
        )
        expected.append(
            (
                dataset.name,
                n_read,
                n_files[dataset.name] - n_read,
                len(records),
                len(kept),
                filled,
                None,
            )
        )
        assert read_published(
            spark, f"{tmp_path}/clean_delivered_{dataset.name}"
        ).count() == len(kept)
    for name in ("plans", "handbook"):
        books = [book for _, book in get_readable_files(files, False, name)]
        expected.append(
            (
                name,
                len(books),
                n_files[name] - len(books),
                None,
                None,
                None,
                sum(map(len, books)),
            )
        )
    assert_rows_equal(summary, expected)
    assert read_published(spark, f"{tmp_path}/rejected_files").count() == sum(
        row[2] for row in expected
    )


def test_features_from_files_are_those_of_the_records_in_delivery_order(
    spark, tables, files, tmp_path
):
    for name, dataset in {
        "policyholders": POLICYHOLDERS,
        "medical_records": MEDICAL,
        "plan_quotes": PLANS,
    }.items():
        fields = [(n, pa.float64()) for n in dataset.numbers] + [
            (t, pa.string()) for t in dataset.texts
        ]
        schema = pa.schema([("row_no", pa.int64()), *fields])
        rows = [
            dict(zip(schema.names, [(file_id << 32) + record_no, *values]))
            for file_id, record_no, *values in brute_force.records(files, dataset)
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")

    features = holders.churn_features_from_files(spark, tables)
    row_no = (F.shiftleft("file_id", 32) + F.col("record_no")).alias("row_no")
    unlabelled = features.select(row_no, *features.columns[2:-1])
    assert_matches_sql(
        unlabelled,
        f"SELECT * EXCLUDE (churnlabel) FROM ({holders_sql.CHURN_FEATURES})",
        tmp_path,
    )
    labels = [row.churnlabel for row in features.collect()]
    assert sum(labels) == len(labels) // 2


def test_rejected_files_are_listed_with_path_and_reason(spark, odd_tables, tmp_path):
    deliveries.read_policyholder_csv(spark, odd_tables, str(tmp_path))
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/rejected_policyholders").select(
            "file_path", "status", "reason"
        ),
        [
            ("policyholders/empty 100%.csv", "unreadable", "there is no header"),
            ("policyholders/latin.csv", "unreadable", "the text is not valid UTF-8"),
            ("policyholders/cut.csv", "unreadable", "a quoted field is never closed"),
            (
                "policyholders/wide.csv",
                "unreadable",
                "a record has 3 fields, but the header has 2",
            ),
            (
                "policyholders/lost.csv",
                "missing",
                "it is registered but was not delivered",
            ),
            (
                "policyholders/export.csv.xlsx",
                "wrong_format",
                "a CSV file was expected",
            ),
        ],
    )


def test_every_readers_rejects_are_published_and_among_the_rejected_deliveries(
    spark, odd_tables, tmp_path
):
    readers = {
        "medical": deliveries.read_medical_csv,
        "plans": deliveries.read_plan_workbooks,
        "handbook": deliveries.handbook_numbers,
        "labelled": deliveries.training_file_gate,
    }
    everything = deliveries.rejected_deliveries(spark, odd_tables).collect()
    assert (
        170,
        "plans",
        "plans/no sheets.xlsx",
        "no_sheets",
        "the workbook has no sheets",
    ) in everything
    for dataset, reader in readers.items():
        reader(spark, odd_tables, str(tmp_path))
        expected = [file for file in everything if file.dataset == dataset]
        assert_rows_equal(
            read_published(spark, f"{tmp_path}/rejected_{dataset}"), expected
        )

    deliveries.workbook_cells(spark, odd_tables, str(tmp_path))
    damaged = [
        "plans/bad second.xlsx",
        "handbook/bad strings.xlsx",
        "handbook/cut.xlsx",
        "handbook/lost.xlsx",
    ]
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/rejected_workbooks").select("file_path"),
        zip(damaged),
    )


def test_rejected_files_leave_a_trace_without_an_output_folder(
    spark, odd_tables, caplog, monkeypatch
):
    deliveries.read_policyholder_csv(spark, odd_tables)
    assert (
        "policyholders/lost.csv: it is registered but was not delivered" in caplog.text
    )
    monkeypatch.setattr(decoding, "REJECTED_FILES_LOGGED", 2)
    deliveries.read_policyholder_csv(spark, odd_tables)
    assert read_published(spark, caplog.records[-1].args[-1]).count() == 6


def test_a_plain_folder_is_registered_in_path_order(spark, folder):
    present = sorted(
        {
            (path, dataset, data)
            for dataset, path, data in DELIVERIES
            if data is not None
        }
    )
    expected = [
        (i, dataset, path, data)
        for i, (path, dataset, data) in enumerate(present, start=1)
    ]
    files = load_manifest(spark, str(folder)).collect()
    assert_rows_equal(
        [
            (*file[:3], folders.Folder(file.folder).content(file.file_path))
            for file in files
        ],
        expected,
    )


def test_files_with_hidden_names_are_read_like_any_other(spark, tmp_path):
    paths = [
        "medical/.b.csv",
        "medical/_late/c.csv",
        "medical/_north.csv",
        "medical/a.csv",
    ]
    for age, path in enumerate(paths):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(f"age\n{age}\n")
    ages = deliveries.read_medical_csv(spark, str(tmp_path)).select("file_id", "age")
    assert_rows_equal(ages, [(1, 0.0), (2, 1.0), (3, 2.0), (4, 3.0)])

    listed = [
        "medical/_north.csv",
        "medical/_late",
        f"../{tmp_path.name}/medical/a.csv",
    ]
    lines = (f"{i},medical,{path}\n" for i, path in enumerate(listed))
    (tmp_path / "register.csv").write_text(
        "file_id,dataset,file_path\n" + "".join(lines)
    )
    statuses = deliveries.source_inventory(spark, str(tmp_path)).select(
        "file_id", "status"
    )
    assert_rows_equal(statuses, [(0, "ok"), (1, "missing"), (2, "missing")])


def test_files_too_large_to_fetch_are_streamed(spark, folder, monkeypatch, settings):
    jobs = deliveries.source_inventory, deliveries.read_plan_workbooks
    fetched = [job(spark, str(folder)).collect() for job in jobs]
    monkeypatch.setattr(folders, "FETCH_BYTES", 10)
    settings("spark.sql.sources.binaryFile.maxLength", "10")
    for job, expected in zip(jobs, fetched):
        assert_rows_equal(job(spark, str(folder)), expected)


def test_a_reader_opens_no_file_of_another_dataset(spark, folder, monkeypatch):
    def medical_only(self, path, start, stop):
        if not path.startswith("medical/"):
            raise PermissionError(path)
        return b"age\n1\n", 6

    medical_only.__module__ = folders.__name__
    monkeypatch.setattr(folders.Folder, "read_range", medical_only)
    monkeypatch.delattr(folders.Folder, "content")
    assert_rows_equal(
        deliveries.read_medical_csv(spark, str(folder)).select("age"), [(1.0,), (1.0,)]
    )


def test_the_records_of_one_large_file_are_spread_over_tasks(spark, tmp_path, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", "16")
    (tmp_path / "medical").mkdir()
    for i, n_records in enumerate([20_000, *[2_000] * 20]):
        (tmp_path / f"medical/{i:02}.csv").write_text("age\n" + "40\n" * n_records)
    records = deliveries.read_medical_csv(spark, str(tmp_path))
    assert largest_partition_share(records.filter("file_id = 1")) <= 0.25


def test_files_are_dealt_to_tasks_by_their_lengths(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lapsewise.sources.register.MAX_BYTES_PER_TASK", 10_000)
    monkeypatch.setattr("lapsewise.sources.register.OPEN_COST_BYTES", 10)
    (tmp_path / "medical").mkdir()
    lengths = {f"medical/{i:02}.csv": 1_000 if i % 10 else 15_000 for i in range(60)}
    for path, length in lengths.items():
        (tmp_path / path).write_text("\n" * length)
    files = load_manifest(spark, str(tmp_path)).withColumn(
        "task", F.spark_partition_id()
    )
    tasks = files.groupBy("task").agg(F.collect_list("file_path")).collect()
    loads = [[lengths[path] for path in paths] for _, paths in sorted(tasks)]
    assert loads[:6] == [[15_000]] * 6
    assert sum(map(len, loads)) == 60 and max(map(sum, loads[6:])) <= 10_000


def test_an_empty_folder_gives_an_empty_register(spark, tmp_path):
    assert load_manifest(spark, str(tmp_path)).count() == 0


def test_the_fingerprint_of_a_folder_follows_its_files(spark, folder):
    register = load_manifest(spark, str(folder))
    before = compute_fingerprint(register)
    assert compute_fingerprint(register) == before
    (folder / "medical/a.csv").write_text("age\n1\n")
    assert compute_fingerprint(register) != before


def test_a_listed_folder_gives_the_same_results_as_the_table(spark, folder, odd_tables):
    lines = [
        f"{10 * i},{dataset},{path}\n"
        for i, (dataset, path, _) in enumerate(DELIVERIES)
    ]
    (folder / "register.csv").write_text(
        "file_id,dataset,file_path\n" + "".join(lines), encoding="utf-8"
    )
    for job in (
        deliveries.source_inventory,
        deliveries.read_policyholder_csv,
        deliveries.read_plan_workbooks,
    ):
        assert_rows_equal(job(spark, str(folder)), job(spark, odd_tables))


def test_named_paths_may_be_missing(spark, folder):
    register = manifest_from_paths(
        spark, {"exams": "medical/b.csv", "market": "nowhere.xlsx"}, str(folder)
    )
    inventory = dataset_inventory(register).select("dataset", "status", "n_rows")
    assert_rows_equal(inventory, [("exams", "ok", 2), ("market", "missing", None)])


def test_an_absent_folder_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        deliveries.source_inventory(spark, str(tmp_path / "nowhere"))
