"""Synthetic CSV and XLSX input files, several of them intentionally malformed."""

from __future__ import annotations

import io
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def build_workbook(sheets: dict[int, str], shared_strings: str | None = None) -> bytes:
    """Build an XLSX archive from row XML keyed by sheet number and optional shared string entries."""
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        archive.writestr("xl/workbook.xml", f"<workbook {_XMLNS}/>")
        for sheet_number, rows_xml in sheets.items():
            sheet_xml = (
                f"<worksheet {_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
            )
            archive.writestr(f"xl/worksheets/sheet{sheet_number}.xml", sheet_xml)
        if shared_strings is not None:
            archive.writestr(
                "xl/sharedStrings.xml", f"<sst {_XMLNS}>{shared_strings}</sst>"
            )
    return buffer.getvalue()


def build_inline_string_rows(*rows: list[str | None]) -> str:
    """Build row XML with inline string cells starting at column A. A None value omits the cell."""

    def build_cell(column_index: int, text: str) -> str:
        return f'<c r="{chr(ord("A") + column_index)}1" t="inlineStr"><is><t>{escape(text)}</t></is></c>'

    return "".join(
        "<row>"
        + "".join(build_cell(i, text) for i, text in enumerate(row) if text is not None)
        + "</row>"
        for row in rows
    )


SHARED_STRINGS = "<si><t>Insurer</t></si><si><r><t>Fam</t></r><r><rPr><b/></rPr><t>ily </t></r></si><si><t/></si>"

ALL_CELL_TYPES_SHEET = (
    '<row><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c r="AA1" t="s"><v>9</v></c></row>'
    "<row/>"
    '<row><c><v> 12.5 </v></c><c r="b3" t="b"><v>1</v></c><c r="C3" t="n"><f>1-8</f><v>-7</v></c><c r="D3"/></row>'
    '<row><c r="A4"><v>1E-3</v></c><c r="B4"><v>.5</v></c><c r="C4"><v>3.</v></c><c r="D4"><v>+2</v></c></row>'
    '<row><c r="A5" t="inlineStr"><is><t>42</t></is></c><c r="B5" t="inlineStr"><is><r><t>run</t></r></is></c>'
    '<c r="C5" t="s"><v>-1</v></c><c r="D5" t="s"/><c r="E5" t="inlineStr"><v>8</v></c><c r="F5"><v/></c></row>'
)

PLAN_SHEET = (
    "<row/>"
    + build_inline_string_rows(
        [
            " Age ",
            "OI",
            None,
            "Monthly Premium",
            "age",
            "Recommended Policy",
            "deductible",
        ],
        ["30", "1", "stray", "1200", "99", "Family Pool", "500", "beyond the header"],
        ["forty", "-1", None, " 900 ", "99", "solo", "waived"],
        ["25", "2", None, "1,250", "99", "", "-"],
        ["61", "0", None, "700"],
        ["45", "0", None, "3e3", "99", "NA", "1000"],
    )
    + '<row/><row><c r="A9"><v>1</v></c><c><v>52</v></c><c r="D9"><v>80</v></c></row>'
)

POLICYHOLDERS_CSV = (
    '\ufeff" AGE ",Income  (LPA),Smoker?,City\xa0,Age.,"Agent\tNote"\r\n'
    '41,5.5,Yes, Pune ,99,"said ""later"",\r\nthen hung up"\r\n'
    "\r\n"
    '"NA",1d, no ,"",99\r\n'
    " 52 ,.5,NULL,null ,99,None\r\n"
    '""\r\n'
    '41,5.5,Yes, Pune ,98,"said ""later"",\r\nthen hung up"'
).encode()

MEDICAL_CSV = "PremiumPrice₹ ,Diabetes?,Blood-Pressure-Problems\n9000,1,0\nn/a,x\n9000,1,0\n".encode()
LONG_NOTE_CSV = b"age,agent_note\n33," + b"x" * 200_000 + b"\n"
MULTI_BLOCK_CSV = b"income_lpa,age,city\n" + b"".join(
    b"%d,%d,t%d\n" % (i % 9, i % 70, i % 400) for i in range(2_345)
)

# (dataset, path, content) for each file, in delivery order.
DELIVERIES = [
    ("policyholders", "policyholders/envoi révisé [1].CSV", POLICYHOLDERS_CSV),
    ("policyholders", "policyholders/long note.csv", LONG_NOTE_CSV),
    ("policyholders", "policyholders/large.csv", MULTI_BLOCK_CSV),
    ("policyholders", "policyholders/envoi révisé [1].CSV", POLICYHOLDERS_CSV),
    ("policyholders", "policyholders/header only.csv", b"age,city"),
    ("policyholders", "policyholders/empty 100%.csv", b""),
    ("policyholders", "policyholders/latin.csv", b"age,city\n1,ok\n2,caf\xe9\n"),
    ("policyholders", "policyholders/cut.csv", b'age,city\n1,ok\n2,"cut of'),
    ("policyholders", "policyholders/wide.csv", b"age,city\n1,ok\n2,a,b\n"),
    ("policyholders", "policyholders/lost.csv", None),
    (
        "policyholders",
        "policyholders/export.csv.xlsx",
        build_workbook({1: build_inline_string_rows(["age"], ["3"])}),
    ),
    ("medical", "medical/a.csv", MEDICAL_CSV),
    (
        "medical",
        "medical/b.csv",
        b"\n\nanychronicdiseases,premiumprice\n1,31000\n0,inf\n",
    ),
    (
        "plans",
        "plans/a.xlsx",
        build_workbook({2: build_inline_string_rows(["age"], ["1"]), 10: PLAN_SHEET}),
    ),
    (
        "plans",
        "plans/four in five.xlsx",
        build_workbook(
            {1: build_inline_string_rows(["oi"], ["1"], ["2"], ["3"], ["4"], ["none"])}
        ),
    ),
    (
        "plans",
        "plans/large.xlsx",
        build_workbook(
            {1: build_inline_string_rows(["oi"], *[["x"]] * 300, *[["2"]] * 1_700)}
        ),
    ),
    ("plans", "plans/empty first.xlsx", build_workbook({1: "", 2: PLAN_SHEET})),
    ("plans", "plans/no sheets.xlsx", build_workbook({})),
    ("plans", "plans/bad second.xlsx", build_workbook({1: PLAN_SHEET, 2: "<row><c>"})),
    ("plans", "plans/really.csv", b"age,oi\n1,2\n"),
    (
        "handbook",
        "handbook/a.xlsx",
        build_workbook({1: ALL_CELL_TYPES_SHEET, 10: "", 2: "<row/>"}, SHARED_STRINGS),
    ),
    (
        "handbook",
        "handbook/no strings.xlsx",
        build_workbook(dict.fromkeys(range(1, 8), ALL_CELL_TYPES_SHEET)),
    ),
    (
        "handbook",
        "handbook/bad strings.xlsx",
        build_workbook({1: ALL_CELL_TYPES_SHEET}, "<si>"),
    ),
    ("handbook", "handbook/cut.xlsx", build_workbook({1: ALL_CELL_TYPES_SHEET})[:200]),
    ("handbook", "handbook/lost.xlsx", None),
    (
        "labelled",
        "labelled/ok.csv",
        b"med_diabetes,Flag,ChurnLabel\n1,TRUE,0\n -2 ,false,2.5\n",
    ),
    ("labelled", "labelled/no target.csv", b"a,Churn Label,smoker\n1,0\n"),
    (
        "labelled",
        "labelled/leak.csv",
        b"Smoker,PREMIUM ,smoker,Pre-Existing Conditions,churn\n1,2,3,4,yes\n",
    ),
    (
        "labelled",
        "labelled/worded.csv",
        b"churnlabel,a, Churn,churn\n1,2,left,1\n0,NA,,1\n",
    ),
    ("labelled", "labelled/gaps.csv", "A & B,é,?,churn\n,,,1\n2\n".encode()),
    ("labelled", "labelled/header only.csv", b"a,churn\n"),
    ("labelled", "labelled/blank.csv", b"\xef\xbb\xbf\r\n\n"),
]
