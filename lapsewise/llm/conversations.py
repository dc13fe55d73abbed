"""Detect structural faults in conversations and repair them with a minimum-cost edit sequence.

Spark sorts the rows and flags their faults. Each row is encoded as one character, so conversations with the same
pattern share a cached search. Conversations too long to collect into one row are split into *segments*. Shortest
paths are computed between all state pairs of each segment. These transitions form a coarser lattice, searched the
same way, whose shortest path gives each segment's entry and exit state. The result is identical to searching the
whole conversation at once.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from lapsewise.llm.edit_lattice import (
    CLOSED,
    START,
    STATES,
    INVALID_SYMBOL,
    Edge,
    EditCosts,
    EditLattice,
    replay_edits,
)
from lapsewise.operators.joins import lookup_join
from lapsewise.operators.ordering import add_running_totals
from lapsewise.runtime import checkpoint, stage

SEGMENT_ROWS = 512
SEGMENTS_PER_SEARCH = 64
REPORTS_PER_BATCH = 10_000

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
# Allowed transitions between consecutive roles, as pairs of role initials.
VALID_ROLE_PAIRS = ("su", "ua", "au")

_SORT_COLUMNS = ["turn", "role", "text"]
_TRANSITIONS_SCHEMA = (
    "array<struct<entry: int, leaving: int, cost: long, audit: string>>"
)
_REPAIR_SCHEMA = (
    "struct<cost: long, audit: string, turns: array<struct<place: int, role: string>>>"
)


@dataclass(frozen=True)
class ConversationRepair:
    """Repaired segments: ``whole`` holds single-segment conversations and ``cut`` holds segments of longer ones."""

    whole: DataFrame
    cut: DataFrame

    @classmethod
    def of(
        cls,
        conversations: DataFrame,
        costs: EditCosts = EditCosts(),
        segment_rows: int = SEGMENT_ROWS,
    ) -> ConversationRepair:
        """Repair (conv_id, turn, role, text) rows by keeping, deleting or inserting rows, or reassigning roles.

        Each row is flagged with its first matching fault: blank, duplicate (same role and text as an earlier row)
        or truncated (not ending in one of ``.!?``). Blank and duplicate rows are always deleted. Roles are compared
        by their initial. Cost ties are broken by the lexicographic order of the edits' initials.

        Rows are sorted by turn (nulls first), role and text. Null roles and texts are treated as empty, long texts
        are read in full, and repeated rows count as duplicates. Rows with a null conv_id are dropped, other columns
        are ignored regardless of name, and empty input returns no rows. ``segment_rows`` never affects the result.
        """
        string_cols = (
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        )
        rows = conversations.select(
            "conv_id", F.col("turn").cast("long"), *string_cols
        ).where("conv_id IS NOT NULL")
        long_conversations = checkpoint(
            rows.groupBy("conv_id").count().where(F.col("count") > segment_rows)
        )
        if not (max_rows := long_conversations.agg(F.max("count")).collect()[0][0]):
            single_segments = _repair_segments(_build_single_segments(rows), costs)
            return cls(single_segments, single_segments.limit(0))

        rows = lookup_join(rows, long_conversations, ["conv_id"])
        segments = stage(
            _split_into_segments(
                rows.where("count IS NOT NULL").drop("count"), segment_rows
            )
        )
        states = _resolve_boundary_states(segments, -(-max_rows // segment_rows), costs)
        single_segments = _build_single_segments(rows.where("count IS NULL"))
        return cls(
            _repair_segments(single_segments, costs),
            _repair_segments(segments.join(states, ["conv_id", "segment"]), costs),
        )

    def turns(self) -> DataFrame:
        """Return repaired rows with role, text and ``original_turn``. ``segment`` and ``place`` define their order."""
        segments = self.whole.unionByName(self.cut)
        turns = segments.select(
            "conv_id", "segment", F.posexplode("turns").alias("place", "turn")
        )
        return turns.select("conv_id", "segment", "place", "turn.*")

    def report(self) -> DataFrame:
        """Return each conversation's fault counts, repair ``cost`` and ``audit``, and a digest of the repaired rows.

        ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid role transitions between adjacent rows.
        ``repaired_sha256`` is computed over the ``role:text`` lines. Hashing is sequential, so all segments of a
        long conversation are streamed through a single task.
        """
        sorted_segments = self.cut.repartition("conv_id").sortWithinPartitions(
            "conv_id", "segment"
        )
        lines = F.array_join(
            F.transform(
                "turns", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)
            ),
            "\n",
        )
        reports = self.whole.select(
            "conv_id",
            *COUNT_COLUMNS,
            "audit",
            F.sha2(lines, 256).alias("repaired_sha256"),
        )
        segments = sorted_segments.select(
            "conv_id", *COUNT_COLUMNS, "audit", lines.alias("lines")
        )
        arrow_schema = to_arrow_schema(reports.schema)
        return reports.unionByName(
            segments.mapInArrow(
                lambda batches: _merge_segment_reports(batches, arrow_schema),
                reports.schema,
            )
        )


def _build_single_segments(rows: DataFrame) -> DataFrame:
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    segments = (
        rows.repartition("conv_id")
        .withColumn("is_seen", is_duplicate)
        .groupBy("conv_id")
        .agg(_collect_sorted_rows())
    )
    null_row = F.lit(None).cast("struct<turn: long, role: string>")
    return segments.withColumns(
        {
            "segment": F.lit(0).cast("long"),
            "previous": null_row,
            "entry": F.lit(START),
            "leaving": F.lit(CLOSED),
        }
    )


def _split_into_segments(rows: DataFrame, segment_rows: int) -> DataFrame:
    """Split conversations into segments, attaching the preceding row to each.

    To avoid skew, no step collects a whole conversation, a whole turn or all duplicates of a row.
    """
    # Identical rows are interchangeable, so any tie-breaker id works. Staging keeps the ids stable.
    rows = stage(
        rows.withColumns({"copy": F.monotonically_increasing_id(), "one": F.lit(1)})
    )
    numbered = add_running_totals(
        rows, ["one"], [*_SORT_COLUMNS, "copy"], by=["conv_id"]
    )
    numbered = stage(
        numbered.select(
            "conv_id", (F.col("one_running") - 1).alias("number"), *_SORT_COLUMNS
        )
    )
    segment = F.expr(f"number div {segment_rows}").alias("segment")

    first_occurrences = numbered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(
        F.min("number").alias("number")
    )
    first_occurrences = first_occurrences.select(
        "conv_id", "number", F.lit(False).alias("is_seen")
    )
    flagged = numbered.join(first_occurrences, ["conv_id", "number"], "left").fillna(
        {"is_seen": True}
    )
    boundary_rows = numbered.withColumn("number", F.col("number") + 1).where(
        F.col("number") % segment_rows == 0
    )
    previous_rows = boundary_rows.select(
        "conv_id", segment, F.struct("turn", "role").alias("previous")
    )
    return (
        flagged.groupBy("conv_id", segment)
        .agg(_collect_sorted_rows())
        .join(previous_rows, ["conv_id", "segment"], "left")
    )


def _collect_sorted_rows() -> Column:
    text = F.col("text")
    fault = (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("is_seen"), DUPLICATE)
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), TRUNCATED)
    )
    return F.sort_array(
        F.collect_list(F.struct(*_SORT_COLUMNS, "is_seen", fault.alias("fault")))
    ).alias("rows")


def _role_pattern() -> Column:
    def to_symbol(row: Column) -> Column:
        initial = F.when(_role_initial(row).isin(*"sua"), _role_initial(row)).otherwise(
            "o"
        )
        return (
            F.when(row.fault.isNull(), initial)
            .when(row.fault == TRUNCATED, F.upper(initial))
            .otherwise(INVALID_SYMBOL)
        )

    return F.array_join(F.transform("rows", to_symbol), "")


def _role_initial(row: Column) -> Column:
    return F.left(row.role, F.lit(1))


def _resolve_boundary_states(
    segments: DataFrame, max_segments: int, costs: EditCosts
) -> DataFrame:
    """Return the ``entry`` and ``leaving`` state of each segment on its conversation's minimum-cost path.

    Transition audit strings are prefix-free, so comparing their ranks breaks ties the same way as comparing the
    strings. The coarser lattices therefore need only one character per segment, encoding that rank and the exit state.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_TRANSITIONS_SCHEMA))

    @F.arrow_udf(_TRANSITIONS_SCHEMA)
    def compute_transitions(patterns: pa.Array) -> pa.Array:
        @cache
        def rank_transitions(pattern: str) -> list[tuple]:
            ranked = enumerate(
                sorted(
                    EditLattice.of_rows(pattern, costs).passages(),
                    key=lambda transition: transition[-1],
                ),
                start=1,
            )
            return [
                (entry_state, exit_state, cost, chr(rank * len(STATES) + exit_state))
                for rank, (entry_state, exit_state, cost, _) in ranked
            ]

        return pa.array(map(rank_transitions, patterns.to_pylist()), arrow_type)

    @F.arrow_udf(_TRANSITIONS_SCHEMA)
    def compose_transitions(groups: pa.Array) -> pa.Array:
        def iter_edges(parts: list[list[dict]]) -> Iterator[Edge]:
            for i, transitions in enumerate(parts):
                for transition in transitions:
                    yield Edge(
                        (i, transition["entry"]),
                        (i + 1, transition["leaving"]),
                        transition["cost"],
                        transition["audit"],
                    )

        return pa.array(
            (
                EditLattice(len(parts), iter_edges(parts.as_py())).passages()
                for parts in groups
            ),
            arrow_type,
        )

    parts = segments.select(
        "conv_id",
        F.col("segment").alias("part"),
        compute_transitions(_role_pattern()).alias("ways"),
    )
    while max_segments > 1:
        groups = parts.groupBy(
            "conv_id", F.expr(f"part div {SEGMENTS_PER_SEARCH}").alias("stretch")
        )
        groups = groups.agg(
            F.sort_array(F.collect_list(F.struct("part", "ways"))).ways.alias("parts")
        )
        parts = groups.select(
            "conv_id",
            F.col("stretch").alias("part"),
            compose_transitions("parts").alias("ways"),
        )
        max_segments = -(-max_segments // SEGMENTS_PER_SEARCH)

    best_paths = parts.select("conv_id", F.inline("ways")).where(
        (F.col("entry") == START) & (F.col("leaving") == CLOSED)
    )
    best_paths = best_paths.select(
        "conv_id",
        F.transform(F.split("audit", ""), lambda s: F.ascii(s) % len(STATES)).alias(
            "ends"
        ),
    )
    exit_states = best_paths.select(
        "*", F.posexplode("ends").alias("segment", "leaving")
    )
    entry_state = F.coalesce(F.get("ends", F.col("segment") - 1), F.lit(START))
    return exit_states.select(
        "conv_id", F.col("segment").cast("long"), entry_state.alias("entry"), "leaving"
    )


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(_REPAIR_SCHEMA))

    @F.arrow_udf(_REPAIR_SCHEMA)
    def find_min_cost_repairs(
        patterns: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        @cache
        def repair(pattern: str, entry_state: int, exit_state: int) -> tuple:
            cost, audit = EditLattice.of_rows(pattern, costs).cheapest(
                entry_state, exit_state
            )
            return cost, audit, list(replay_edits(pattern, audit, entry_state))

        return pa.array(
            list(
                map(
                    repair,
                    patterns.to_pylist(),
                    entry_states.to_pylist(),
                    exit_states.to_pylist(),
                )
            ),
            arrow_type,
        )

    def compare_with_previous(row: Column, i: Column) -> Column:
        prev_row = F.coalesce(
            F.get("rows", i - 1).dropFields("text", "is_seen", "fault"), "previous"
        )
        is_illegal = ~F.concat(_role_initial(prev_row), _role_initial(row)).isin(
            *VALID_ROLE_PAIRS
        )
        return F.struct(
            F.greatest(row.turn - prev_row.turn - 1, F.lit(0)).alias("gap"),
            is_illegal.alias("is_illegal"),
        )

    def count_faults(fault: str) -> Column:
        return (
            F.size(F.filter("rows", lambda row: row.fault == fault))
            .cast("long")
            .alias(fault)
        )

    def build_repaired_turn(turn: Column) -> Column:
        row = F.get("rows", turn.place)
        role = F.coalesce(turn.role, row.role)
        text = F.coalesce(row.text, F.lit(""))
        return F.struct(
            role.alias("role"), text.alias("text"), row.turn.alias("original_turn")
        )

    derived_cols = {
        "repair": find_min_cost_repairs(_role_pattern(), "entry", "leaving"),
        "steps": F.transform("rows", compare_with_previous),
    }
    return segments.withColumns(derived_cols).select(
        "conv_id",
        "segment",
        F.aggregate(
            "steps", F.lit(0).cast("long"), lambda total, step: total + step.gap
        ).alias("gaps"),
        *map(count_faults, FAULTS),
        F.size(F.filter("steps", lambda step: step.is_illegal))
        .cast("long")
        .alias("illegal"),
        "repair.cost",
        "repair.audit",
        F.transform("repair.turns", build_repaired_turn).alias("turns"),
    )


def _merge_segment_reports(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive segments of the same conversation into a single report."""

    def build_report(conv_id: object, segments: Iterator[dict]) -> dict:
        counts = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = ""
        for segment in segments:
            counts.update({name: segment[name] for name in COUNT_COLUMNS})
            audits.append(segment["audit"])
            if segment["lines"]:
                digest.update((separator + segment["lines"]).encode())
                separator = "\n"
        return {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }

    segments = (segment for batch in batches for segment in batch.to_pylist())
    reports = itertools.starmap(
        build_report, itertools.groupby(segments, lambda segment: segment["conv_id"])
    )
    return (
        pa.RecordBatch.from_pylist(list(report_batch), schema)
        for report_batch in itertools.batched(reports, REPORTS_PER_BATCH)
    )
