"""Test token budget allocation and document sampling for data mixtures."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lapsewise.llm.mixing import Mixture, Recipe, allocate_budget
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents

SCHEMA = "doc_id long, text string, lang string, source string"
A = ("web", "en", "a")
B = ("web", "en", "b")
C = ("web", "fr", "a")
D = ("books", "en", "c")


def test_shortfall_is_redistributed_to_siblings_before_parent():
    recipe = Recipe(budget_tokens=800)
    assert recipe.quotas({A: 999, B: 999, C: 999, D: 999}) == {
        A: 100,
        B: 100,
        C: 200,
        D: 400,
    }
    assert recipe.quotas({A: 10, B: 999, C: 999, D: 999}) == {
        A: 10,
        B: 190,
        C: 200,
        D: 400,
    }
    assert recipe.quotas({A: 10, B: 20, C: 999, D: 999}) == {
        A: 10,
        B: 20,
        C: 370,
        D: 400,
    }
    assert recipe.quotas({A: 10, B: 20, C: 30, D: 999}) == {A: 10, B: 20, C: 30, D: 740}


def test_quotas_respect_weights_max_epochs_and_exclusions():
    available_tokens = {A: 100, B: 100, C: 100, D: 100}
    recipe = Recipe(
        domain_weights={"web": 3},
        language_weights={"en": 2},
        source_weights={"b": 0},
        max_epochs=2.5,
    )
    assert recipe.quotas(available_tokens) == {A: 200, B: 0, C: 100, D: 100}
    assert replace(recipe, budget_share=9).quotas(available_tokens) == {
        A: 250,
        B: 0,
        C: 250,
        D: 250,
    }
    with pytest.raises(ValueError):
        Recipe(source_weights={"a": -1})


@given(
    st.integers(0, 500),
    st.lists(st.tuples(st.integers(1, 9), st.integers(0, 200)), max_size=6),
)
def test_allocations_sum_to_budget_and_respect_limits(budget, children):
    limits = [limit for _, limit in children]
    allocations = allocate_budget(
        budget, [Fraction(weight) for weight, _ in children], limits
    )
    assert sum(allocations) == min(budget, sum(limits))
    assert all(
        0 <= allocation <= limit for allocation, limit in zip(allocations, limits)
    )


def test_each_leaf_samples_shortest_prefix_of_epochs_that_meets_quota(spark):
    rows = [
        (i, "w " * (1 + i % 9), ("en", "en", None)[i % 3], "hot" if i % 10 else "rare")
        for i in range(600)
    ]
    rows += [
        (600, None, "en", "hot"),
        (601, "", "de", "mute"),
        (None, "a b", "en", None),
    ]
    rows += [(602, "w " * 50_000, "xx", "hot")]
    docs = documents(spark, rows + rows[:20], SCHEMA)
    recipe = Recipe({"rare": "books"}, budget_tokens=1500, max_epochs=2.5)
    mixture = Mixture.of(docs, recipe)
    quotas = {(leaf.lang, leaf.source): leaf.quota for leaf in mixture.plan.collect()}
    assert sum(quotas.values()) == 1500

    candidates_df = Mixture.of(
        docs.repartition(5), replace(recipe, budget_tokens=10**9, max_epochs=3)
    ).picks()
    tokens_by_leaf = Counter()
    sampled_keys = set()
    expected = []
    for row in sorted(candidates_df.collect(), key=lambda row: (row.epoch, row.turn)):
        leaf = row.lang, row.source
        if tokens_by_leaf[leaf] < quotas[leaf] or (leaf, row.turn) in sampled_keys:
            tokens_by_leaf[leaf] += row.n_tokens
            sampled_keys.add((leaf, row.turn))
            expected.append(row)
    assert_rows_equal(mixture.picks(), expected)
    assert {row.epoch for row in expected if row.source == "rare"} == {0, 1, 2}
    first_epoch_ids, second_epoch_ids = (
        [row.doc_id for row in expected if (row.source, row.epoch) == ("rare", epoch)]
        for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )

    sampled_df = mixture.take(docs)
    assert sampled_df.columns == docs.columns
    assert_rows_equal(sampled_df.select("doc_id"), [(row.doc_id,) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert Mixture.of(documents(spark, [], SCHEMA), Recipe()).picks().count() == 0
