"""Stream rows and shared strings from an XLSX archive on an executor. Interpreting the values is left to Spark."""

from __future__ import annotations

import io
import re
import string
import struct
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from lzma import LZMAError
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

# Names defined by the Office Open XML spreadsheet format.
SHEET_PREFIX = "xl/worksheets/sheet"
SHARED_STRINGS = "xl/sharedStrings.xml"
NAMESPACE = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_ROW, _CELL, _VALUE, _INLINE, _TEXT, _ENTRY = (
    NAMESPACE + tag for tag in ("row", "c", "v", "is", "t", "si")
)

# A file's bytes, or a function that opens it.
Content = bytes | Callable[[], BinaryIO]

_MAX_INT = 2**31 - 1
_STRING_INDEX = re.compile(r"\s*\+?[0-9]{1,18}\s*")
# Exceptions raised by zipfile and its codecs, depending on which part of an archive is corrupt.
_CORRUPTION_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    LZMAError,
    struct.error,
    zlib.error,
)


class UnreadableFileError(Exception):
    """Raised when a file is corrupt. The message describes the cause."""


class Cell(NamedTuple):
    """A worksheet cell with its 0-based column index, declared type, raw text and value.

    For an unresolved shared string, the value is its index in the shared string table.
    """

    column_index: int
    cell_type: str | None
    raw_value: str | None
    cell_value: str | int


class WorkbookArchive:
    """A streaming workbook reader whose ``parts`` (the sheets, then the shared strings) can be read independently."""

    def __init__(self, data: Content):
        self._row_counts: dict[str, int] = {}
        self._column_index = cache(column_index)
        with _translate_read_errors():
            self._archive = ZipFile(
                io.BytesIO(data) if isinstance(data, bytes) else data()
            )
            members = set(self._archive.namelist())
            self.sheets = sorted(
                member for member in members if member.startswith(SHEET_PREFIX)
            )
            self.parts = [*self.sheets, *members & {SHARED_STRINGS}]
            self.unpacked_bytes = sum(
                self._archive.getinfo(part).file_size for part in self.parts
            )

    def check(self, part: str) -> None:
        """Raise UnreadableFileError unless the part is well-formed."""
        with _translate_read_errors(), self._archive.open(part) as xml:
            # A target without handlers makes the parser check well-formedness without building a tree.
            ElementTree.parse(xml, ElementTree.XMLParser(target=object()))

    def count_rows(self, sheet: str) -> int:
        """Return the number of rows in the sheet, including rows without cells."""
        if sheet not in self._row_counts:
            self._row_counts[sheet] = sum(1 for _ in self._elements(sheet, _ROW))
        return self._row_counts[sheet]

    def rows(self, sheet: str) -> Iterator[list[Cell]]:
        """Yield the sheet's rows as stored, including rows without cells."""
        for row in self._elements(sheet, _ROW):
            yield [self._cell(cell) for cell in row.findall(_CELL)]

    def strings(self) -> Iterator[str]:
        """Yield the shared strings in order, concatenating the rich text runs of each."""
        for entry in (
            self._elements(SHARED_STRINGS, _ENTRY)
            if SHARED_STRINGS in self.parts
            else ()
        ):
            yield "".join(run.text or "" for run in entry.iter(_TEXT))

    def _elements(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        """Yield the elements with the given tag, removing each from the tree once it has been consumed."""
        with _translate_read_errors(), self._archive.open(part) as xml:
            ancestors = [ElementTree.Element("")]
            for event, element in ElementTree.iterparse(xml, ("start", "end")):
                if event == "start":
                    ancestors.append(element)
                elif ancestors.pop().tag == tag:
                    yield element
                    ancestors[-1].clear()

    def _cell(self, cell: ElementTree.Element) -> Cell:
        cell_type = cell.get("t")
        raw_value = cell.findtext(_VALUE, "")
        match cell_type:
            case "s":
                value = (
                    self._shared_string(int(raw_value))
                    if _STRING_INDEX.fullmatch(raw_value)
                    else ""
                )
            case "inlineStr":
                value = cell.findtext(f"{_INLINE}/{_TEXT}", raw_value)
            case _:
                value = raw_value
        return Cell(
            self._column_index(cell.get("r", "").rstrip(string.digits)),
            cell_type,
            raw_value or None,
            value,
        )

    def _shared_string(self, index: int) -> str | int:
        return index


class Workbook(WorkbookArchive):
    """A workbook small enough for one task. Validates all parts up front and keeps the shared strings in memory."""

    def __init__(self, data: Content, counting: bool = False):
        """If ``counting`` is true, validate sheets by counting their rows. This is slower but may save a second pass."""
        super().__init__(data)
        validate_sheet = self.count_rows if counting else self.check
        for sheet in self.sheets:
            validate_sheet(sheet)
        self._strings = list(self.strings())

    def _elements(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        with _translate_read_errors():
            return ElementTree.fromstring(self._archive.read(part)).iter(tag)

    def _shared_string(self, index: int) -> str:
        return self._strings[index] if index < len(self._strings) else ""


def column_index(address: str) -> int:
    """Return the 0-based column index of a cell address such as ``AB12``, or 0 if it has no letters."""
    letters = re.findall("[A-Za-z]", address)
    column_number = sum(
        (int(letter, 36) - 9) * 26**exponent
        for exponent, letter in enumerate(reversed(letters))
    )
    return min(column_number - 1, _MAX_INT) if letters else 0


@contextmanager
def _translate_read_errors() -> Iterator[None]:
    try:
        yield
    except ElementTree.ParseError as error:
        raise UnreadableFileError(f"its XML is not well-formed ({error})") from error
    except _CORRUPTION_ERRORS as error:
        raise UnreadableFileError(f"it is no valid zip archive ({error})") from error
