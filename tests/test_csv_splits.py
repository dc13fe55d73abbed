"""The CSV parser against brute force, whole and in splits, on made-up and deliberately corrupted files."""

import csv
import io
import itertools
import random
import re

from pyspark import TaskContext

from lapsewise.plans import deliveries
from lapsewise.runtime import create_local_df
from lapsewise.sources import csv_splits, folders
from lapsewise.sources.decoding import decode_shapes, decode_tables
from lapsewise.sources.versions import read_published
from tests import brute_force
from tests.comparing import assert_rows_equal, get_physical_plan

BYTE_FRAGMENTS = [
    b"a",
    b" ",
    b",",
    b'"',
    b"\n",
    b"\r\n",
    b"\r",
    b"\xef\xbb\xbf",
    b"\xc3",
    b"\0",
    b"\xf0\x9f\x98\x80",
]


def make_register(spark, contents):
    rows = ((i, "any", "a.csv", data) for i, data in enumerate(contents))
    return create_local_df(
        spark, rows, "file_id long, dataset string, file_path string, file_bytes binary"
    )


def written(rows) -> bytes:
    text = io.StringIO()
    csv.writer(text).writerows(rows)
    return text.getvalue().encode("utf-8-sig")


def make_edge_case_rows(draw, n_rows):
    return [
        ["".join(draw.choices('a é,"\r\n\x85', k=draw.randrange(6))) for _ in range(2)]
        for _ in range(n_rows)
    ]


def decode_register(register):
    """Each file's header and records or else None, and the reasons given."""
    lines, reasons = {}, {}
    for block in sorted(
        decode_tables(register, as_csv=True).collect(), key=lambda block: block.block_no
    ):
        if block.block_no == 0:
            lines[block.file_id], reasons[block.file_id] = (
                block.header and [block.header],
                block.reason,
            )
        if block.rows:
            assert block.rows_before == len(lines[block.file_id]) - 1
            lines[block.file_id] += block.rows
    return [lines[file_id] for file_id in sorted(lines)], reasons


def test_any_bytes_are_read_or_refused_as_brute_force_does(spark, monkeypatch):
    draw = random.Random(1)
    contents = [
        b"".join(draw.choices(BYTE_FRAGMENTS, k=draw.randrange(15)))
        for _ in range(1_000)
    ]
    contents += [
        b"a,b,c\n" + b"".join(pieces)
        for pieces in itertools.product([b"x", b",", b'"', b"\n"], repeat=5)
    ]
    contents += [b"a\n\xed\xa0\x80", b"a\n\xc0\xaf", b"a\n\xf4\x90\x80\x80"]
    tables = [make_edge_case_rows(draw, draw.randrange(1, 5)) for _ in range(500)]
    register = make_register(spark, [*contents, *map(written, tables)])
    expected = [*map(brute_force.parse_csv, contents), *tables]

    whole, reasons = decode_register(register)
    assert whole == expected
    counted = decode_shapes(register, as_csv=True).select(
        "file_id", "header", "n_rows", "reason"
    )
    assert_rows_equal(
        counted,
        [
            (i, rows and rows[0], rows and len(rows) - 1, reasons[i])
            for i, rows in enumerate(expected)
        ],
    )
    for split_bytes in (3, 7):
        monkeypatch.setattr(csv_splits, "SPLIT_BYTES", split_bytes)
        assert decode_register(register) == (expected, reasons)
    shapes = decode_shapes(register, as_csv=True).select("file_id", "header", "n_rows")
    assert_rows_equal(
        shapes,
        [
            (i, rows and rows[0], rows and len(rows) - 1)
            for i, rows in enumerate(expected)
        ],
    )


def test_jobs_give_the_same_cells_and_rejections_from_splits(
    spark, odd_tables, tmp_path, monkeypatch, no_broadcast
):
    whole = deliveries.read_any_csv(spark, odd_tables, f"{tmp_path}/whole")
    monkeypatch.setattr(csv_splits, "SPLIT_BYTES", 16)
    assert_rows_equal(
        deliveries.read_any_csv(spark, odd_tables, f"{tmp_path}/split"), whole
    )
    assert_rows_equal(
        *(
            read_published(spark, f"{tmp_path}/{way}/rejected_csv_files")
            for way in ("split", "whole")
        )
    )


def test_tasks_share_one_plain_file_with_quoted_line_breaks(
    spark, tmp_path, monkeypatch
):
    rows = [
        ["n", "note"],
        *([str(i), f'line\n{i},"quoted"\r\n' * (i % 5)] for i in range(5_000)),
    ]
    rows[2_000][1] = '"\n,' * 30_000
    (tmp_path / "in/any").mkdir(parents=True)
    n_bytes = (tmp_path / "in/any/_large.csv").write_bytes(written(rows))
    read_range = folders.Folder.read_range
    log = str(tmp_path / "reads.txt")

    def logged(self, path, start, stop):
        with open(log, "a") as reads:
            reads.write(f"{TaskContext.get().taskAttemptId()} {stop - start}\n")
        return read_range(self, path, start, stop)

    logged.__module__ = folders.__name__
    monkeypatch.setattr(folders.Folder, "read_range", logged)
    monkeypatch.setattr(csv_splits, "SPLIT_BYTES", 10_000)
    table = deliveries.read_any_csv(spark, f"{tmp_path}/in", file_id=1)
    assert_rows_equal(
        table, [(int(n) + 1, int(n), note or None) for n, note in rows[1:]]
    )
    reads = sorted(
        tuple(map(int, line.split()))
        for line in (tmp_path / "reads.txt").read_text().splitlines()
    )
    per_task = [
        sum(length for _, length in own)
        for _, own in itertools.groupby(reads, lambda read: read[0])
    ]
    assert len(per_task) > 6 and max(per_task) < 0.6 * n_bytes


def test_files_in_a_table_are_parsed_without_python(spark):
    assert not re.search(
        "Python|Arrow",
        get_physical_plan(
            csv_splits.parse_small_files(make_register(spark, [b"a\n1"]))
        ),
    )
