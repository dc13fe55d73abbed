"""Brute-force reference implementations of the jobs. They share no code with the library."""

from __future__ import annotations

import io
import math
import re
from collections import Counter
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

import numpy as np
import pyarrow.parquet as pq

NA_VALUES = set(
    ",NA,N/A,n/a,#N/A,#NA,#N/A N/A,<NA>,NULL,null,None,NaN,nan,-NaN,-nan,1.#IND,-1.#IND,1.#QNAN,-1.#QNAN".split(
        ","
    )
)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def number(text: str | None) -> float | None:
    if text is None or not set(text.strip()) <= set("+-.0123456789eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def normalize_header(name: str) -> str:
    return "_".join(name.lower().split())


def strict(name: str) -> str:
    return "".join(
        c for c in normalize_header(name) if c == "_" or (c.isascii() and c.isalnum())
    )


def parse_csv(data: bytes) -> list[list[str]] | None:
    """Parse CSV bytes into a header row followed by records, or return None if the file is unreadable."""
    try:
        text = data.decode("utf-8-sig") + "\n"
    except UnicodeDecodeError:
        return None
    field_pattern = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!"))([^,\r\n]*)(,|\r\n|\r|\n)')
    rows, row, offset = [], [], 0
    while offset < len(text):
        match = field_pattern.match(text, offset)
        if not match:
            return None
        quoted, unquoted, delimiter = match.groups()
        row.append((quoted or "").replace('""', '"') + unquoted)
        if delimiter != ",":
            if len(row) > 1 or match[0] != delimiter:
                rows.append(row)
            row = []
        offset = match.end()
    return rows if rows and max(map(len, rows)) == len(rows[0]) else None


def extract_csv_columns(rows: list[list[str]]) -> list[list[str | None]]:
    """Return the values of each column, with missing and NA values as None."""
    return [
        [r[i] if i < len(r) and r[i] not in NA_VALUES else None for r in rows[1:]]
        for i in range(len(rows[0]))
    ]


def column_type(values: list[str | None]) -> str:
    if values and all(
        value and re.fullmatch("[+-]?[0-9]+", value.strip()) for value in values
    ):
        return "integer"
    if values and all(value is None or number(value) is not None for value in values):
        return "double"
    return (
        "boolean"
        if values and {str(value).lower() for value in values} <= {"true", "false"}
        else "text"
    )


def mode(values: list):
    """Return the most frequent value, breaking ties by the smallest."""
    return min(Counter(values).items(), key=lambda item: (-item[1], item[0]))[0]


def parse_workbook(data: bytes) -> dict[str, list[list[tuple]]] | None:
    """Parse each sheet into rows of (column, type, raw value, value), or return None if the file is unreadable."""
    try:
        archive = ZipFile(io.BytesIO(data))
        part_names = [
            n
            for n in sorted(archive.namelist())
            if n.startswith(("xl/worksheets/sheet", "xl/sharedStrings"))
        ]
        parts = {name: minidom.parseString(archive.read(name)) for name in part_names}
    except (BadZipFile, ExpatError):
        return None
    entries = parts.pop(
        "xl/sharedStrings.xml", minidom.Document()
    ).getElementsByTagName("si")
    shared_strings = {
        str(i): _extract_text(entry.getElementsByTagName("t"))
        for i, entry in enumerate(entries)
    }
    return {
        name: [
            [_cell(c, shared_strings) for c in row.getElementsByTagName("c")]
            for row in part.getElementsByTagName("row")
        ]
        for name, part in parts.items()
    }


def _extract_text(elements) -> str:
    return "".join(node.data for element in elements for node in element.childNodes)


def _cell(cell, shared_strings: dict[str, str]) -> tuple:
    alphabet = [chr(code) for code in range(ord("A"), ord("Z") + 1)]
    column_labels = alphabet + [
        first + second for first in alphabet for second in alphabet
    ]
    column_index = column_labels.index(
        cell.getAttribute("r").upper().rstrip("0123456789") or "A"
    )
    cell_type = cell.getAttribute("t") or None
    raw = _extract_text(cell.getElementsByTagName("v"))
    inline_nodes = [
        t
        for t in cell.getElementsByTagName("t")
        if t.parentNode.tagName == "is" and cell_type == "inlineStr"
    ]
    return (
        column_index,
        cell_type,
        raw or None,
        (
            shared_strings.get(raw, "")
            if cell_type == "s"
            else _extract_text(inline_nodes) if inline_nodes else raw
        ),
    )


def parse_register_files(
    data_dir: str, register_table: str = "source_files"
) -> list[dict]:
    """Return the registered files in delivery order, adding ``is_csv`` and ``parsed`` (None if unreadable)."""
    files = sorted(table(data_dir, register_table), key=lambda file: file["file_id"])
    for file in files:
        file["is_csv"] = file["file_path"].lower().endswith(".csv")
        parse = parse_csv if file["is_csv"] else parse_workbook
        file["parsed"] = (
            None if file["file_bytes"] is None else parse(file["file_bytes"])
        )
    return files


def get_readable_files(
    files: list[dict], is_csv: bool, dataset: str | None = None
) -> list[tuple]:
    """Return the ID and parsed content of each readable file in the given format."""
    return [
        (file["file_id"], file["parsed"])
        for file in files
        if file["parsed"] is not None
        and file["is_csv"] == is_csv
        and dataset in (None, file["dataset"])
    ]


def records(files: list[dict], dataset) -> list[tuple]:
    """Return the file ID, record number and values of every record in a dataset."""
    if dataset.in_csv:
        return _extract_csv_records(files, dataset.name, dataset.numbers, dataset.texts)
    return _extract_plan_records(files, dataset.texts)


def _extract_csv_records(
    files: list[dict], dataset: str, numeric_columns: tuple, text_columns: tuple
) -> list[tuple]:
    records = []
    for file_id, rows in get_readable_files(files, True, dataset):
        columns_by_name = dict(
            reversed(list(zip(map(strict, rows[0]), extract_csv_columns(rows))))
        )
        for i in range(len(rows) - 1):
            record = {name: values[i] for name, values in columns_by_name.items()}
            records.append(
                (
                    file_id,
                    i + 1,
                    *(number(record.get(n)) for n in numeric_columns),
                    *map(record.get, text_columns),
                )
            )
    return records


def _extract_plan_records(files: list[dict], column_names: tuple) -> list[tuple]:
    records = []
    for file_id, sheets in get_readable_files(files, False, "plans"):
        rows = [
            {cell[0]: cell[3] for cell in row}
            for row in next(iter(sheets.values()), [])
            if row
        ]
        columns = []
        for name in column_names if rows else ():
            matching_indices = [
                index for index, header in rows[0].items() if strict(header) == name
            ]
            values = [
                row.get(min(matching_indices), "") if matching_indices else None
                for row in rows[1:]
            ]
            if 5 * sum(number(value) is not None for value in values) > 4 * len(values):
                values = [None if number(value) is None else value for value in values]
            columns.append(values)
        records += [
            (file_id, i, *values) for i, values in enumerate(zip(*columns), start=1)
        ]
    return records


def cells(files: list[dict], dataset: str | None = None) -> list[tuple]:
    return [
        (file_id, sheet, row_index, cell_index, *cell)
        for file_id, sheets in get_readable_files(files, False, dataset)
        for sheet, rows in sheets.items()
        for row_index, row in enumerate(rows, start=1)
        for cell_index, cell in enumerate(row, start=1)
    ]


def extract_handbook_figures(files: list[dict]) -> list[tuple]:
    return [
        (*cell_key, float(raw), cell_type in (None, "n"))
        for *cell_key, _, cell_type, raw, _ in cells(files, "handbook")
        if raw
        and all(
            part.isascii() and part.isdigit()
            for part in raw.strip().removeprefix("-").split(".", 1)
        )
    ]


def pairwise_auc(labels, scores) -> float | None:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    signs = np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0]))
    return float((signs.mean() + 1) / 2) if signs.size else None


def best_single_feature_auc(labels, features: np.ndarray) -> float:
    return max(0.5 + abs(pairwise_auc(labels, column) - 0.5) for column in features.T)


def fit_logistic_newton(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a class-balanced logistic regression with L2 penalty ||w||^2 / 2. Return the coefficients, then the intercept."""
    design = np.column_stack([features, np.ones(len(labels))])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    params = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ params))
        gradient = design.T @ (weights * (p - labels)) + penalty @ params
        params -= np.linalg.solve(
            design.T * (weights * p * (1 - p)) @ design + penalty, gradient
        )
    return params
