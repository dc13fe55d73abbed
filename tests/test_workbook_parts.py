"""Made-up workbooks that are large or sparse."""

import pytest

from lapsewise.plans import deliveries
from lapsewise.sources import formats, workbook_parts
from tests.comparing import assert_rows_equal
from tests.made_up_files import build_workbook


def write_source_file(tmp_path, data: bytes) -> str:
    (tmp_path / "handbook").mkdir()
    (tmp_path / "handbook/a.xlsx").write_bytes(data)
    return str(tmp_path)


@pytest.mark.parametrize(
    "job",
    [
        deliveries.workbook_cells,
        deliveries.read_any_workbook,
        deliveries.read_plan_workbooks,
        deliveries.source_inventory,
        deliveries.rejected_deliveries,
    ],
)
def test_workbooks_read_by_parts_give_the_same_results(
    spark, odd_tables, monkeypatch, job
):
    whole = job(spark, odd_tables).collect()
    monkeypatch.setattr(workbook_parts, "MAX_XML_BYTES_PER_TASK", 0)
    assert_rows_equal(job(spark, odd_tables), whole)


def test_no_task_holds_the_strings_of_a_large_workbook(spark, tmp_path, monkeypatch):
    def row(*numbers: int) -> str:
        return (
            "<row>"
            + "".join(
                f'<c r="{at}1" t="s"><v>{n}</v></c>' for at, n in zip("AC", numbers)
            )
            + "</row>"
        )

    def refuse(*_):
        raise AssertionError("the workbook was opened whole")

    refuse.__module__ = formats.__name__
    monkeypatch.setattr(formats.Workbook, "__init__", refuse)
    texts = [f"Text {i} " + "x" * 2_000 for i in range(2_500)]
    sheet = row(1, 0) + "".join(row(7 * i % 2_600, 3) for i in range(2_100))
    folder = write_source_file(
        tmp_path,
        build_workbook(
            {1: sheet, 2: ""}, "".join(f"<si><t>{text}</t></si>" for text in texts)
        ),
    )
    expected = [
        (i + 1, (texts + [""] * 100)[7 * i % 2_600], "", texts[3]) for i in range(2_100)
    ]
    assert_rows_equal(deliveries.read_any_workbook(spark, folder, file_id=1), expected)


def test_a_header_may_reach_past_column_16384(spark, tmp_path):
    header = '<row><c r="B1"><v>near</v></c><c r="AAAA1"><v>Far</v></c></row>'
    rows = '<row><c r="AAAA2"><v>7</v></c><c r="XFE2"><v>stray</v></c><c r="AAAB2"><v>beyond</v></c></row>'
    rows += '<row><c r="AAAA3"><v>8</v></c></row>'
    cells = deliveries.read_any_workbook(
        spark, write_source_file(tmp_path, build_workbook({1: header + rows}))
    )
    assert cells.count() == 2 * 18_279
    filled = cells.filter("text_value IS DISTINCT FROM ''").drop(
        "table_name", "file_id"
    )
    far = [
        (record_no, 18_279, "far", True, number, None)
        for record_no, number in ((1, 7.0), (2, 8.0))
    ]
    assert_rows_equal(filled, [(1, 16_385, "", False, None, "stray"), *far])
