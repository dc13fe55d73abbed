"""Normalisation of manually entered text and file headers."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise.functions.names import ColumnOrName, as_column, to_columns

# All characters with the Unicode White_Space property. Spark's trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
UNKNOWN = "unknown"

_WHITESPACE_RUN_PATTERN = f"[{WHITE_SPACE}]+"
_INVALID_NAME_CHAR_PATTERN = "[^a-z0-9_]"


def strip(column: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(as_column(column), F.lit(WHITE_SPACE))


def fold(column: ColumnOrName) -> Column:
    """Strip and lowercase a string, so that comparisons ignore case and surrounding whitespace."""
    return F.lower(strip(column))


def normalize_category(column: ColumnOrName) -> Column:
    """Strip and lowercase a categorical value, mapping null, blank and ``nan`` to ``unknown``."""
    text = fold(column)
    return F.when(~text.isin("", "nan"), text).otherwise(UNKNOWN)


def keyword_flag(columns: Sequence[ColumnOrName], keyword: str) -> Column:
    """Return 1 if any column contains ``keyword`` (case-insensitive), else 0. Nulls never match."""
    has_keyword = reduce(
        or_,
        (F.lower(column).contains(keyword.lower()) for column in to_columns(columns)),
    )
    return F.when(has_keyword, 1).otherwise(0)


def normalize_header(header: ColumnOrName) -> Column:
    """Strip and lowercase a header, replacing each run of whitespace with one underscore."""
    return F.regexp_replace(fold(header), _WHITESPACE_RUN_PATTERN, "_")


def strict_name(header: ColumnOrName) -> Column:
    """Apply ``normalize_header``, then remove everything except ASCII letters, digits and underscores."""
    return F.regexp_replace(normalize_header(header), _INVALID_NAME_CHAR_PATTERN, "")


def normalize_name(name: str, strict: bool = True) -> str:
    """Normalise a schema field name in plain Python, like ``strict_name`` or, if not strict, ``normalize_header``."""
    normalized = re.sub(_WHITESPACE_RUN_PATTERN, "_", name.strip(WHITE_SPACE).lower())
    return re.sub(_INVALID_NAME_CHAR_PATTERN, "", normalized) if strict else normalized
