"""Parse CSV files with native Spark expressions, splitting large files across tasks.

A line break ends a record only outside quotes, and whether a byte is quoted depends on all preceding bytes. A large
file is therefore first divided into fixed-size byte ranges, and each range is scanned from every possible parser
state. A prefix scan over the resulting state transitions gives each range's actual start state, and thus a record
boundary in it. The *splits* between these boundaries are then parsed independently. A small file is a single split.

A quote opens a field only as its first character, and text after the closing quote belongs to the field.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.joins import broadcast_if_small
from lapsewise.runtime import checkpoint, ensure_min_parallelism, choose_num_tasks
from lapsewise.sources.folders import Folder
from lapsewise.sources.register import (
    MAX_BYTES_PER_TASK,
    file_columns,
    file_key,
    is_csv,
)

SPLIT_BYTES = 2 << 20

# Parser states, in which the next quote would respectively open a quoted section, be a literal, or close the section.
_AT_EDGE, _IN_PLAIN, _IN_QUOTES = range(3)
_PREFIX_BY_STATE = {_AT_EDGE: "", _IN_PLAIN: "x", _IN_QUOTES: '"'}

# Possessive quantifiers keep matching linear in time and constant in stack depth, regardless of field length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\r\n]*+'
_FIELD_MAYBE_OPEN = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD_MAYBE_OPEN}(?:,{_FIELD_MAYBE_OPEN})*+"
# Matches all fields but the last, skipping directly from one field that contains a quote to the next.
_TERMINATED_FIELDS = rf'\A(?:[^"]*+(?>(?<=[^,\r\n])|"{_QUOTED_CONTENT}")[^,\r\n]*+[,\r\n])*+(?:[^"]*[,\r\n])?'


def parse_small_files(files: DataFrame, with_lines: bool = True) -> DataFrame:
    """Parse each small file as a single split. Large files are flagged with ``is_large`` and left unparsed.

    Each split has its parsed ``lines`` and a ``lines_before`` offset, plus the file-level ``file_size`` (null if the
    file is missing), ``header``, record count ``n_rows`` and, for unreadable files, a rejection ``reason``. If
    ``with_lines`` is false, the fields after the header are only counted.
    """
    initial_bounds = F.array(F.lit(0), F.when(is_csv(), SPLIT_BYTES).otherwise(0)).cast(
        "array<long>"
    )
    sized_files = files.withColumns(
        {
            "file_size": F.length(_inline_file_bytes(files)).cast("long"),
            "bounds": initial_bounds,
        }
    )
    first_ranges = _read_byte_ranges(
        ensure_min_parallelism(_explode_byte_ranges(sized_files), "file_id")
    ).withColumn("is_large", F.col("file_size") > SPLIT_BYTES)
    splits = _parse_splits(
        first_ranges.withColumn(
            "content", F.when(~F.col("is_large"), F.col("content"))
        ),
        with_lines,
    )
    file_metadata = {
        "header": F.col("first_line"),
        "n_rows": F.col("n_lines") - 1,
        "lines_before": F.lit(0).cast("long"),
    }
    return (
        splits.withColumns(file_metadata)
        .withColumn("excess", _overflow_field_count())
        .withColumn("reason", _rejection_reason())
    )


def parse_large_files(
    files: DataFrame, n_bytes: int, with_lines: bool = True
) -> DataFrame:
    """Parse large files into splits, with each task reading only its own ranges. ``n_bytes`` is the total file size."""
    key = file_key(files)
    n_tasks = choose_num_tasks(
        files.sparkSession, n_bytes, SPLIT_BYTES, MAX_BYTES_PER_TASK
    )

    def repartition_and_read(files_with_bounds: DataFrame) -> DataFrame:
        partition_id = F.pmod(F.hash(*key), F.lit(n_tasks)) + F.col("range_no")
        return _read_byte_ranges(
            _explode_byte_ranges(files_with_bounds).repartitionById(
                n_tasks, partition_id
            )
        )

    fixed_size_bounds = F.array_append(
        F.sequence(F.lit(0), F.col("file_size") - 1, F.lit(SPLIT_BYTES)),
        F.col("file_size"),
    )
    bounds = checkpoint(
        _find_record_boundaries(
            repartition_and_read(files.withColumn("bounds", fixed_size_bounds))
        )
    )
    splits = checkpoint(
        _parse_splits(
            repartition_and_read(files.join(broadcast_if_small(bounds), key)),
            with_lines,
        )
    )

    running_window = Window.partitionBy(*key).orderBy("range_no")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    file_metadata = {
        "header": F.first("first_line", ignorenulls=True).over(file_window),
        "n_rows": F.sum("n_lines").over(file_window) - 1,
        "lines_before": F.sum("n_lines").over(running_window) - F.col("n_lines"),
        "is_utf8": F.bool_and("is_utf8").over(file_window),
        "is_open": F.bool_or("is_open").over(file_window),
    }
    split_metadata = splits.withColumns(file_metadata).withColumn(
        "excess", F.first(_overflow_field_count(), ignorenulls=True).over(file_window)
    )
    split_metadata = checkpoint(
        split_metadata.select(
            *key,
            "range_no",
            "header",
            "n_rows",
            "lines_before",
            _rejection_reason().alias("reason"),
        )
    )
    return splits.join(broadcast_if_small(split_metadata), [*key, "range_no"])


def _inline_file_bytes(files: DataFrame) -> Column:
    return (
        F.col("file_bytes")
        if "file_bytes" in files.columns
        else F.lit(None).cast("binary")
    )


def _explode_byte_ranges(files: DataFrame) -> DataFrame:
    """Return one row per byte range in a file's ``bounds``, with its ``content`` if the manifest holds the bytes."""

    def build_range(start: Column, i: Column) -> Column:
        stop = F.get("bounds", i + 1)
        content = F.substring(
            _inline_file_bytes(files),
            (start + 1).try_cast("int"),
            (stop - start).try_cast("int"),
        )
        return F.struct(
            i.alias("range_no"),
            start.alias("start"),
            stop.alias("stop"),
            content.alias("content"),
        )

    ranges = F.inline(
        F.transform(F.slice("bounds", 1, F.size("bounds") - 1), build_range)
    )
    return files.select(
        *file_columns(files), *({"folder"} & set(files.columns)), "file_size", ranges
    )


def _read_byte_ranges(ranges: DataFrame) -> DataFrame:
    """Read the byte ranges of files stored in a folder. Python workers only do the I/O, not the parsing."""

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_folder = cache(Folder)
        for batch in batches:
            for row in batch.to_pylist():
                if row["folder"]:
                    result = get_folder(row["folder"]).read_range(
                        row["file_path"], row["start"], row["stop"]
                    )
                    row["content"], row["file_size"] = result or (None, None)
                yield pa.RecordBatch.from_pylist([row], batch.schema)

    return (
        ranges.mapInArrow(read_batches, ranges.schema)
        if "folder" in ranges.columns
        else ranges
    )


def _find_record_boundaries(ranges: DataFrame) -> DataFrame:
    """Return each file's split ``bounds``: 0, the first record end in each range after the first, and the file size."""

    def scan_range(text: Column) -> Column:
        last_field = F.regexp_replace(text, _TERMINATED_FIELDS, "")
        first_record = F.regexp_extract(text, rf"\A(?:{_FIELD},)*+{_FIELD}[\r\n]", 0)
        # After removing any closed quoted section, the last field's first character determines the end state.
        state_marker = F.left(
            F.regexp_replace(last_field, rf'\A"{_QUOTED_CONTENT}"', ""), F.lit(1)
        )
        state_index = F.array_position(F.array(F.lit(""), F.lit('"')), state_marker)
        record_end = (
            F.col("stop") - F.length(text) + F.nullif(F.length(first_record), F.lit(0))
        )
        return F.struct(
            F.lit([_IN_PLAIN, _AT_EDGE, _IN_QUOTES])[state_index].alias("state"),
            record_end.alias("record_end"),
        )

    # Latin-1 has one character per byte, and encodes quote, comma, CR and LF the same way as UTF-8.
    text = F.decode("content", "ISO-8859-1")
    decoded_ranges = ranges.withColumn("text", _strip_bom(text, "\xef\xbb\xbf"))
    prefixed_texts = F.array(
        *(F.concat(F.lit(prefix), "text") for prefix in _PREFIX_BY_STATE.values())
    )
    files = decoded_ranges.withColumn(
        "scans", F.transform(prefixed_texts, scan_range)
    ).groupBy(*file_key(ranges))
    sorted_ranges = F.sort_array(F.collect_list(F.struct("start", "scans")))
    files = files.agg(sorted_ranges.scans.alias("scans"), F.max("stop").alias("stop"))

    def apply_prefix_scan_step(transitions: Column, exponent: Column) -> Column:
        def compose_with_preceding(current: Column, i: Column) -> Column:
            preceding = F.get(transitions, i - F.pow(2, exponent).cast("int"))
            return F.coalesce(
                F.transform(preceding, lambda state: current[state]), current
            )

        return F.transform(transitions, compose_with_preceding)

    exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size("scans"))))
    cumulative_transitions = F.aggregate(
        exponents, F.transform("scans", lambda scan: scan.state), apply_prefix_scan_step
    )
    record_ends = F.transform(
        cumulative_transitions,
        lambda states, i: F.get(F.get("scans", i + 1), states[_AT_EDGE]).record_end,
    )
    bounds = F.concat(F.array(F.lit(0)), F.array_compact(record_ends), F.array("stop"))
    return files.select(*file_key(ranges), F.array_distinct(bounds).alias("bounds"))


def _strip_bom(text: Column, byte_order_mark: str) -> Column:
    return F.when(
        F.col("start") == 0, F.regexp_replace(text, rf"\A{byte_order_mark}", "")
    ).otherwise(text)


def _parse_splits(splits: DataFrame, with_lines: bool) -> DataFrame:
    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)', group)
            for group in (1, 2)
        )
        unescaped = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    def extract_raw_fields(record: Column) -> Column:
        return F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(f",({_FIELD_MAYBE_OPEN})"), 1
        )

    def parse_fields(record: Column) -> Column:
        return F.when(
            record.contains('"'), F.transform(extract_raw_fields(record), unquote)
        ).otherwise(F.split(record, ","))

    def count_fields(record: Column) -> Column:
        n_commas = F.octet_length(record) - F.octet_length(
            F.replace(record, F.lit(","))
        )
        return F.when(
            record.contains('"'), F.size(extract_raw_fields(record))
        ).otherwise(n_commas + 1)

    text = _strip_bom(F.try_validate_utf8(F.col("content").cast("string")), "\ufeff")
    records = splits.withColumn(
        "records", F.regexp_extract_all(text, F.lit(_RECORD), 0)
    )
    stats_columns = {
        "is_utf8": F.col("records").isNotNull(),
        "is_open": F.try_element_at("records", F.lit(-1)).rlike(
            rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
        ),
        "n_lines": F.array_size("records").cast("long"),
    }
    if with_lines:
        records = records.withColumn("lines", F.transform("records", parse_fields))
        first_line = F.get("lines", 0)
        field_counts = F.transform("lines", F.size)
    else:
        first_line = parse_fields(F.get("records", 0))
        field_counts = F.transform("records", count_fields)
    shape_columns = {"first_line": first_line, "widths": F.array_distinct(field_counts)}
    return records.withColumns(stats_columns | shape_columns).drop("content", "records")


def _overflow_field_count() -> Column:
    """Return the field count of the first record that has more fields than the header."""
    return F.get(
        F.filter("widths", lambda field_count: field_count > F.size("header")), 0
    )


def _rejection_reason() -> Column:
    overflow_message = F.format_string(
        "a record has %d fields, but the header has %d", "excess", F.size("header")
    )
    return (
        F.when(~F.col("is_utf8"), "the text is not valid UTF-8")
        .when(F.col("excess").isNotNull(), overflow_message)
        .when(F.col("is_open"), "a quoted field is never closed")
        .when(F.col("header").isNull(), "there is no header")
    )
