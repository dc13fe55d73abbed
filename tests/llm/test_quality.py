"""Test document quality metrics, rules and filtering policies."""

import pytest

from lapsewise.llm import quality
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

CLEAN_WORDS = generate_words(1, 100)
FAILING_TEXT_BY_RULE = {
    "too_few_words": " ".join(CLEAN_WORDS[:19]),
    "repeated_windows": " ".join(CLEAN_WORDS[:84] + CLEAN_WORDS[:16]),
    "symbols": " ".join(CLEAN_WORDS) + "#" * 11,
    "odd_word_length": " ".join(word * 4 for word in CLEAN_WORDS),
    "repeated_lines": "".join(f"{word}\nmenu bar\nmenu bar\n" for word in CLEAN_WORDS),
    "few_letters": " ".join(word + "123456" for word in CLEAN_WORDS),
    "shouting": " ".join(CLEAN_WORDS).upper(),
    "stutter": " ".join(f"{word} {word}" for word in CLEAN_WORDS),
}


def test_metrics_match_brute_force(spark):
    repetitive_texts = [
        " ".join(generate_words(seed, seed, n_kinds=2)) for seed in range(6, 60)
    ]
    extreme_texts = [
        " ".join(generate_words(0, 150_000, n_kinds=5)),
        "x" * 300_000,
        "a " * 9,
        "<a|b> 5% $&*#",
    ]
    rows = list(enumerate(EDGE_CASE_TEXTS + repetitive_texts + extreme_texts)) + [
        (None, "no id"),
        (3, "one"),
    ]
    metrics_df = quality.compute_quality_metrics(documents(spark, rows))
    actual_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows_equal(
        actual_df, [(doc_id, *brute_force.measurements(text)) for doc_id, text in rows]
    )


def test_each_rule_sets_its_own_bit_and_values_at_threshold_pass(spark):
    boundary_texts = [
        " ".join(CLEAN_WORDS[:20]),
        " ".join(CLEAN_WORDS[:85] + CLEAN_WORDS[:15]),
        " ".join(CLEAN_WORDS) + "#" * 10,
    ]
    rows = [
        (quality.RULE_BITS[name], text) for name, text in FAILING_TEXT_BY_RULE.items()
    ]
    rows += [(0, text) for text in boundary_texts] + [
        (quality.RULE_BITS["too_few_words"], None)
    ]
    metrics_df = quality.compute_quality_metrics(documents(spark, rows))
    assert_rows_equal(
        metrics_df.select("doc_id", "failure_bits"), [(bit, bit) for bit, _ in rows]
    )


def test_policies_and_ablations_are_computed_from_failure_bits(spark):
    rows = [(0, 50), (1, 5), (1, 7), (3, 18), (4, 30), (6, 40)]
    metrics_df = spark.createDataFrame(rows, "failure_bits long, n_words long")
    for policy, expected in (
        (quality.BASE_POLICY, [(0, 1), (4, 1)]),
        (quality.PROSE_POLICY, [(0, 2)]),
    ):
        assert_rows_equal(
            quality.apply_policy(metrics_df, policy)
            .filter("kept")
            .select("failure_bits", "policy_version"),
            expected,
        )
    assert_rows_equal(
        quality.compute_rule_ablations(metrics_df, quality.BASE_POLICY).filter(
            "docs_failing > 0"
        ),
        [
            ("too_few_words", True, 3, 2, 12, 2),
            ("repeated_windows", True, 2, 1, 40, 5),
            ("symbols", False, 2, 1, 30, 2),
        ],
    )


def test_filter_returns_passing_rows_unchanged(spark):
    docs = documents(
        spark,
        [
            (1, " ".join(CLEAN_WORDS)),
            (1, " ".join(CLEAN_WORDS)),
            (2, None),
            (3, FAILING_TEXT_BY_RULE["shouting"]),
        ],
    )
    filtered_df = quality.filter_by_policy(docs)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df, docs.filter("doc_id = 1"))
    assert quality.filter_by_policy(documents(spark, [])).count() == 0


def test_filter_computes_metrics_once_without_shuffle_or_python_udfs(
    spark, small_tables
):
    plan = get_physical_plan(
        quality.filter_by_policy(
            spark.read.parquet(f"{small_tables}/documents.parquet")
        )
    )
    assert plan.count(r"\p{Lu}") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="spelling"):
        quality.QualityPolicy(3, ("symbols", "spelling"))
