"""Rule-based quality filtering, backed by a table of per-document metrics and failure bits.

The metrics are computed in a single pass over the texts, without a shuffle. A policy is just a bitmask over the
failure bits, so evaluating another policy or ablating a rule never rescans the texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.corpus import WORD_PATTERN, bind_once, text_or_empty

WINDOW_WORDS = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Failure condition for each rule. A rule's position is its bit index in persisted metrics, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "stutter": "100 * n_stutters > 30 * n_words",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.rules) - set(RULES)):
            raise ValueError(f"Unknown quality rules: {unknown}")

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def violations(self) -> Column:
        """Return ``failure_bits`` masked to the rules this policy enforces."""
        return F.col("failure_bits").bitwiseAND(self.mask)


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_windows"))
PROSE_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "symbols",
        "odd_word_length",
        "repeated_lines",
        "few_letters",
        "shouting",
        "stutter",
    ),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, all quality metrics and ``failure_bits`` for each row of ``docs``.

    Rows are evaluated independently, so duplicate rows and null ids are preserved and empty input produces
    no rows. A null or empty text scores 0 on every metric and fails only ``too_few_words``. Texts are never
    truncated, and one of n words takes O(n log n) time. A ratio exactly at its threshold passes.
    Other columns are ignored regardless of name.
    """
    return _with_quality_metrics(docs, F.col("doc_id"))


def apply_policy(metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add a ``kept`` flag and the ``policy_version`` used to compute it."""
    return metrics.withColumns(
        {"kept": policy.violations() == 0, "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Return the rows of ``docs`` that pass the policy, with all their columns."""
    metrics = _with_quality_metrics(docs, F.struct("*").alias("document"))
    return apply_policy(metrics, policy).filter("kept").select("document.*")


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """For each rule, count the documents that fail it, and the documents and words whose outcome depends on it alone.

    The latter would be recovered by removing a rule that is in the policy, or filtered out by adding one that is not.
    """
    failure_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = F.explode(
        F.create_map(*(F.lit(part) for rule in RULE_BITS.items() for part in rule))
    ).alias("rule", "bit")
    failure_bits = F.col("failure_bits")
    rule_bit = F.col("bit")
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0
    is_sole_failure = (
        failure_bits.bitwiseAND(rule_bit.bitwiseOR(policy.mask)) == rule_bit
    )
    return (
        failure_counts.select("*", rules)
        .groupBy("rule", (rule_bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(fails_rule.cast("long") * F.col("n_docs")).alias("docs_failing"),
            F.sum(is_sole_failure.cast("long") * F.col("n_docs")).alias("docs_decided"),
            F.sum(is_sole_failure.cast("long") * F.col("n_words")).alias(
                "words_decided"
            ),
            F.bit_or(fails_rule.cast("long") * failure_bits.bitwiseXOR(rule_bit)).alias(
                "fails_with_bits"
            ),
        )
    )


def _with_quality_metrics(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    # The generator blocks predicate pushdown, so a downstream filter cannot cause the metrics to be computed twice.
    metrics = docs.select(
        passthrough_col, F.inline(F.array(_compute_text_metrics(text_or_empty())))
    )
    bits = (
        F.expr(condition).cast("long") * RULE_BITS[name]
        for name, condition in RULES.items()
    )
    return metrics.withColumn("failure_bits", reduce(lambda a, b: a.bitwiseOR(b), bits))


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(
        words: Column, lines: Column, non_lowercase_chars: Column
    ) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": F.regexp_count(non_lowercase_chars, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_letters": word_chars
            - F.regexp_count(non_lowercase_chars, F.lit(r"[^\p{L}\p{M}]")),
            "n_capitals": F.regexp_count(non_lowercase_chars, F.lit(r"\p{Lu}")),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i + 1))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # Literal replace and split is several times faster than extracting words with a regex.
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), "\t\n\v\f\r", text
    )
    text_parts = F.struct(
        F.array_remove(F.split(normalized, " "), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(normalized, "[a-z ]+", "").alias("unusual"),
    )
    return bind_once(
        text_parts, lambda parts: build_metrics(parts.words, parts.lines, parts.unusual)
    )


def _window_hashes(words: Column) -> Column:
    """Hash the n-gram at each position by doubling its width up to ``WINDOW_WORDS``. Trailing hashes cover fewer words."""

    def extend_hashes(items: Column, offset: int) -> Column:
        return F.zip_with(
            items,
            F.slice(items, offset + 1, F.size(items)),
            lambda a, b: F.xxhash64(a, b),
        )

    hashes, width = words, 1
    while width < WINDOW_WORDS:
        step = min(width, WINDOW_WORDS - width)
        hashes = bind_once(hashes, partial(extend_hashes, offset=step))
        width = width + step
    return hashes


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of ``WINDOW_WORDS`` words that occurs more than once.

    Most texts take the fast path, where all hashes are distinct. Otherwise, sorting makes duplicate n-grams adjacent.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.window == F.get(sorted_ngrams, i - 1).window) | (
                ngram.window == F.get(sorted_ngrams, i + 1).window
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, n: total + n)

    def ngram_at(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, WINDOW_WORDS), " ").alias("window"),
            start.alias("start"),
        )

    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1), ngram_at
    )
    all_distinct = F.size(F.array_distinct(_window_hashes(words))) == F.size(words)
    return F.when(all_distinct, 0).otherwise(
        bind_once(
            bind_once(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
    )
