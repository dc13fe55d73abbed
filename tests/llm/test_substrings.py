"""Removing repeated passages, against a set of all windows."""

import random
import re

import pytest

from lapsewise.llm import arrays, substrings
from lapsewise.llm.substrings import remove_repeats
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words


def make_overlapping_rows(window):
    draw = random.Random(window)
    passages = [generate_words(seed, 60) for seed in range(40)]
    texts = []
    for seed in range(300):
        start = draw.randrange(40)
        quoted = draw.choice(passages)[start : start + window + draw.randrange(-2, 6)]
        texts.append(
            generate_words(100 + seed, draw.randrange(12))
            + quoted
            + generate_words(900 + seed, draw.randrange(12))
        )
    texts += [generate_words(seed, 300, n_kinds=2) for seed in range(30)]
    texts += [
        ["x"] * 45,
        generate_words(50, 23) * 3,
        *[generate_words(51, 30)] * 150,
        generate_words(52, 100_000) + generate_words(52, 25),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        "\n".join(generate_words(51, 30)),
        " ".join(generate_words(51, 30)).upper(),
    ]
    draw.shuffle(texts)
    return [
        *enumerate(texts, start=-50),
        (5, texts[55]),
        (5, texts[55][1:] if texts[55] else "a"),
        (None, texts[0]),
    ]


@pytest.mark.parametrize("window", [20, 7, 1])
def test_exactly_the_words_in_later_windows_go(spark, window):
    rows = make_overlapping_rows(window)
    cut = remove_repeats(documents(spark, rows), window, bucket_bytes=80_000)
    assert_rows_equal(
        cut.drop("repeats"), brute_force.remove_duplicate_substrings(rows, window)
    )


@pytest.mark.parametrize("frequent_from", [256, 3])
def test_hashes_of_ten_bits_give_the_same_repeats(spark, monkeypatch, frequent_from):
    rolling_hashes = arrays.rolling_hashes
    scramble = arrays.scramble

    def shortened(word_hashes, width):
        return scramble(rolling_hashes(word_hashes, width) % 1024)

    shortened.__module__ = arrays.__name__
    monkeypatch.setattr(arrays, "rolling_hashes", shortened)
    monkeypatch.setattr(substrings, "MAX_GROUPS_PER_OWNER", frequent_from)
    rows = make_overlapping_rows(20)[:-3]
    cut = remove_repeats(documents(spark, rows), bucket_bytes=80_000).collect()
    assert_rows_equal(
        [row[:-1] for row in cut], brute_force.remove_duplicate_substrings(rows)
    )
    assert_rows_equal(
        [(row.doc_id, *repeat) for row in cut for repeat in row.repeats],
        brute_force.repeats(rows),
    )


def test_repeats_are_maximal_and_name_their_source(spark):
    rows = [(1, "a b c d e f"), (2, "q b c d e f r a b c"), (3, "c d"), (4, "e f q")]
    cut = (
        remove_repeats(documents(spark, rows), window=3)
        .filter("n_removed > 0")
        .collect()
    )
    assert [
        (row.doc_id, row.kept_text, list(map(tuple, row.repeats))) for row in cut
    ] == [(2, "q r", [(1, 6, 1, 1), (7, 10, 1, 0)])]


def test_the_texts_are_shuffled_once(spark, small_tables, settings):
    settings("spark.sql.adaptive.enabled", "false")
    plan = get_physical_plan(
        remove_repeats(spark.read.parquet(f"{small_tables}/documents.parquet"))
    )
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_tables_without_words(spark, rows):
    assert_rows_equal(
        remove_repeats(documents(spark, rows)),
        [(doc_id, 0, 0, "", []) for doc_id, _ in rows],
    )
