"""Tests for conversation repair against a brute-force search of edit scripts. All turns are synthetic."""

import itertools
import random
from collections import defaultdict

import pytest

from lapsewise.llm import conversations, queries
from lapsewise.llm.conversations import ConversationRepair
from lapsewise.llm.edit_lattice import CLOSED, START, EditCosts, EditLattice
from lapsewise.sources.versions import read_published
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = [
    "user",
    "user",
    "assistant",
    "assistant",
    "system",
    "tool",
    "User",
    "usher",
    "",
    None,
]


def make_malformed_rows():
    rng, rows = random.Random(1), []
    for conv_id, n_rows in enumerate([*(rng.randrange(1, 12) for _ in range(150)), 70]):
        for turn in range(n_rows):
            text = rng.choice(
                [
                    f"Line {rng.randrange(40)}{suffix}"
                    for suffix in (".", "? \n", "!", "", ".\xa0")
                ]
                + [None]
            )
            rows.append(
                (
                    conv_id,
                    rng.choice([turn, turn, turn, 2 * turn, None]),
                    rng.choice(ROLES),
                    text,
                )
            )
    rows += [
        (-1, turn, "user", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000 + "."])
    ]
    return [
        *rows,
        *rows[:40],
        *[(-2, None, "user", "Again.")] * 30,
        (None, 0, "user", "Lost."),
    ]


def expected_repairs(rows):
    rows_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        rows_by_conv_id[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: brute_force.repair_conversation(conv_rows)
        for conv_id, conv_rows in rows_by_conv_id.items()
        if conv_id is not None
    }


def test_short_patterns_get_cheapest_edit_script_with_lexicographic_tie_break():
    for pattern in (
        symbols for n in range(5) for symbols in itertools.product("suaoSUA-", repeat=n)
    ):
        rows = [
            (i, s.lower(), "" if s == "-" else f"{i}" + "." * s.islower())
            for i, s in enumerate(pattern)
        ]
        expected = brute_force.repair_conversation(rows)[0][-3:-1]
        assert (
            EditLattice.of_rows("".join(pattern), EditCosts()).cheapest(START, CLOSED)
            == expected
        )


def test_edit_costs_determine_edit_script():
    assert EditLattice.of_rows("uau", EditCosts()).cheapest(START, CLOSED) == (
        3,
        "KKKI",
    )
    assert EditLattice.of_rows("uau", EditCosts(insert=9)).cheapest(START, CLOSED) == (
        4,
        "KKD",
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)


@pytest.mark.parametrize("segment_rows", [512, 3])
def test_reports_and_turns_match_reference_regardless_of_segment_size(
    spark, monkeypatch, many_ranges, segment_rows
):
    monkeypatch.setattr(conversations, "SEGMENTS_PER_SEARCH", 3)
    rows = make_malformed_rows()
    repair = ConversationRepair.of(
        documents(spark, rows, SCHEMA), segment_rows=segment_rows
    )
    expected = expected_repairs(rows)
    assert_rows_equal(
        repair.report(),
        [(conv_id, *report) for conv_id, (report, _) in expected.items()],
    )
    turns = [
        (row.conv_id, row.role, row.text) for row in sorted(repair.turns().collect())
    ]
    assert turns == [
        (conv_id, *turn)
        for conv_id in sorted(expected)
        for turn in expected[conv_id][1]
    ]


def test_skewed_conversation_is_split_into_segments(spark):
    rows = [
        (1, turn, ROLES[turn % 2 * 2], f"Turn {turn}.")
        for turn in range(20_000)
        if turn != 12_345
    ]
    repair = ConversationRepair.of(
        documents(spark, [*rows, (2, 0, "user", "Hello?")], SCHEMA)
    )
    assert repair.cut.count() == 40
    assert_rows_equal(
        repair.report().drop("repaired_sha256"),
        [
            (1, 1, 0, 0, 0, 1, 3, "K" * 12_345 + "I" + "K" * 7_654),
            (2, 0, 0, 0, 0, 0, 3, "KI"),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    repair = ConversationRepair.of(documents(spark, [], SCHEMA))
    assert repair.report().count() == repair.turns().count() == 0


def test_job_publishes_repaired_turns(spark, small_tables, tmp_path):
    conversations_df = spark.read.parquet(
        f"{small_tables}/conversations.parquet"
    ).select("conv_id", "turn", "role", "text")
    expected = expected_repairs(conversations_df.collect())
    report_df = queries.repaired_conversations(spark, small_tables, str(tmp_path))
    assert_rows_equal(
        report_df, [(conv_id, *report) for conv_id, (report, _) in expected.items()]
    )
    assert read_published(spark, f"{tmp_path}/repaired_turns").count() == sum(
        len(turns) for _, turns in expected.values()
    )
