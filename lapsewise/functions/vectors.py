"""Array representation for rows that are too wide to store as one column per value."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sparse_to_dense(
    entries: Column, width: Column, fill_fn: Callable[[Column, Column], Column]
) -> Column:
    """Expand sparse ``(place, value)`` entries, sorted by 0-based ``place``, into a dense array of length ``width``.

    ``fill_fn(start, length)`` returns the fill values for a run of missing indices.
    """

    def fill_gap_before(end: Column, i: Column) -> Column:
        start = F.coalesce(F.get(entries, i - 1)["place"] + 1, F.lit(0))
        return fill_fn(start, end - start)

    segments = F.transform(
        entries,
        lambda entry, i: F.array_append(
            fill_gap_before(entry["place"], i), entry["value"]
        ),
    )
    dense = F.concat(F.flatten(segments), fill_gap_before(width, F.size(entries)))
    return F.when(F.size(entries) == width, entries["value"]).otherwise(dense)
