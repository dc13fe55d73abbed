"""Test the source divergence audit against a per-term reference implementation using Python integers."""

import random
from collections import defaultdict

import pytest

from lapsewise.llm import divergence, queries
from lapsewise.llm.divergence import SourceProfiles
from lapsewise.runtime import create_local_df
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

SCHEMA = "text string, lang string, source string"


def make_skewed_corpus():
    rng = random.Random(1)
    sources = ["hot"] * 5 + ["a", "B", "é", "😀", "￿", "", None]
    rows = [
        (
            " ".join(generate_words(i, rng.randrange(80), rng.choice([20, 900]))),
            rng.choice(["en", "en", None]),
            source,
        )
        for i, source in enumerate(sources * 30)
    ]
    rows += [
        (text, "odd", source)
        for text in [*EDGE_CASE_TEXTS, "It's X-ray_2 ÉTÉ été @a[b`c{d"]
        for source in "xxy"
    ]
    rows += [
        ("only once", "rare", "a"),
        ("once more", "rare", "b"),
        (None, "rare", "c"),
        ("1 2 3", "en", "mute"),
    ]
    return [
        *rows,
        *[("all alone", "single", "a")] * 3,
        ("wb " * 300_000, "en", "long"),
        *rows[:20],
    ]


@pytest.mark.parametrize("scattered", [False, True])
def test_audit_matches_brute_force(spark, monkeypatch, request, scattered):
    if scattered:
        request.getfixturevalue("no_broadcast")
        monkeypatch.setattr(divergence, "SOURCES_PER_TILE", 2)
        monkeypatch.setattr(divergence, "COUNTED_BYTES", 2_000)
    rows = make_skewed_corpus()
    assert_rows_equal(
        SourceProfiles.of(documents(spark, rows, SCHEMA)).audit(25),
        brute_force.audit_divergence(rows, 25),
    )


def test_group_bitsets_contain_each_retained_term_once(spark):
    rows = [
        ("a a b c", "en", "x"),
        ("a b c c d", "en", "x"),
        ("a b c", "en", "y"),
        ("d", "en", "z"),
    ]
    n_terms = defaultdict(int)
    for row in SourceProfiles.of(documents(spark, rows, SCHEMA)).bitsets().collect():
        n_terms[row.source, row["count"]] += row.bits.bit_count()
    assert n_terms == {("x", 3): 2, ("x", 2): 1, ("y", 1): 3, ("z", 0): 3}


def test_scaled_probability_is_exact_for_counts_in_the_trillions(spark):
    rows = [(0, 7), (9 * 10**9, 10**10), (3 * 10**13 + 1, 7 * 10**13 + 3)]
    probabilities_df = create_local_df(spark, rows, "count long, mass long").select(
        divergence._scaled_probability("count", "mass")
    )
    assert_rows_equal(
        probabilities_df, [(1 + 10**9 * (count + 1) // mass,) for count, mass in rows]
    )


def test_overused_terms_applies_partial_top_k_before_shuffle(spark):
    terms_df = SourceProfiles.of(
        documents(spark, make_skewed_corpus()[:50], SCHEMA)
    ).overused_terms()
    assert "200, Partial" in get_physical_plan(terms_df)


def test_empty_input_returns_no_rows(spark):
    assert SourceProfiles.of(documents(spark, [], SCHEMA)).audit().count() == 0


def test_source_divergence_job_matches_brute_force(spark, small_tables):
    rows = (
        spark.read.parquet(f"{small_tables}/documents.parquet")
        .select("text", "lang", "source")
        .collect()
    )
    audit_df = queries.source_divergence(spark, small_tables)
    assert [dtype for _, dtype in audit_df.dtypes] == ["string"] * 4 + ["bigint", "int"]
    assert_rows_equal(audit_df, brute_force.audit_divergence(rows))
