"""Rule-based URL filtering, with a character n-gram classifier as the fallback when no rule matches.

One character-level Markov model is trained on the URLs that the rules allow and another on those they block. Both
use Witten-Bell smoothing to interpolate across context lengths. A URL's score is the per-character log-likelihood
ratio of the block model to the allow model. The blocking threshold is calibrated on URLs from held-out hosts,
because the URLs that fall through to the models come from hosts not seen in training.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.joins import lookup_join
from lapsewise.runtime import checkpoint

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Model alphabet: letters, 0 for any digit, the separators, * for any other character, and $ as the end marker.
SEPARATORS = ":./?=&#_-"
ALPHABET = f"{string.ascii_lowercase}0{SEPARATORS}*$"
HOLDOUT_MODULUS = 5
# Histogram buckets per unit of score. Scores are on a log scale, so at most a few thousand buckets are populated.
STEPS_PER_UNIT = 100


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path, e.g. ``example.com/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true where the rule matches the URL."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    max_context: int = 4,
    false_block_cost: float = 2.0,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, score and threshold for each row of ``pages`` (``page_id``, ``url``).

    The longest matching rule takes precedence, with ties broken by rule order. Unmatched URLs are blocked if their
    score exceeds the threshold, which weights the false positive rate (allowed URLs blocked) ``false_block_cost``
    times as heavily as the false negative rate. The threshold is infinite unless both verdicts have training examples.

    A URL that is null or lacks ``://`` gets an empty host and path and a null score, and is allowed. All others are
    scored in full, from scheme to fragment, with no length limit. Duplicate rows and null ids are preserved, extra
    columns are ignored regardless of their names, and an empty input returns no rows.
    """
    urls = checkpoint(
        apply_rules(pages, rules).withColumn("identity", F.xxhash64("page_id", "url"))
    )
    is_holdout = F.pmod(F.xxhash64("host"), F.lit(HOLDOUT_MODULUS)) == 0
    is_labelled = F.col("verdict").isNotNull()
    model = MarkovRatioModel.fit(urls.filter(is_labelled & ~is_holdout), max_context)
    scored = checkpoint(model.score(urls, "identity"))
    threshold = (
        calibrate_threshold(scored.filter(is_labelled & is_holdout), false_block_cost)
        if model.knows_both()
        else math.inf
    )
    predicted_verdict = F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.drop("identity", "url").withColumns(
        {
            "verdict": F.coalesce("verdict", predicted_verdict),
            "threshold": F.lit(threshold),
        }
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return page_id, url, host, path, and the longest matching rule and its verdict (both null if none matches)."""
    url, url_pattern = (
        F.coalesce(F.col("url").cast("string"), F.lit("")),
        r"://([^/?#]*)([^?#]*)",
    )
    host = _ascii_lower(F.regexp_extract(url, url_pattern, 1))
    path = F.regexp_extract(url, url_pattern, 2)
    matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    urls = pages.select(
        "page_id", url.alias("url"), host.alias("host"), path.alias("path")
    )
    return urls.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


@dataclass(frozen=True)
class MarkovRatioModel:
    """N-gram counts per verdict. Each ``gram`` is a character preceded by up to ``max_context`` others."""

    counts: DataFrame
    max_context: int

    @classmethod
    def fit(cls, urls: DataFrame, max_context: int) -> MarkovRatioModel:
        """Count n-grams in all of ``urls`` (url, verdict). Lower-order counts are rolled up from the highest order."""
        highest_order_counts = (
            urls.select("verdict", _explode_ngrams(max_context))
            .groupBy("gram")
            .agg(
                *(
                    F.count_if(F.col("verdict") == verdict).alias(verdict)
                    for verdict in VERDICTS
                )
            )
        )
        suffixes = highest_order_counts.withColumn(
            "gram", F.explode(_ngram_suffixes(F.col("gram"), max_context))
        )
        counts = suffixes.groupBy("gram").agg(
            *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
        )
        return cls(checkpoint(counts), max_context)

    def knows_both(self) -> bool:
        """Return whether the training data contained both verdicts."""
        return all(self.counts.agg(*map(F.sum, VERDICTS)).collect()[0])

    def score(self, urls: DataFrame, key: str) -> DataFrame:
        """Add a ``score`` column. Rows sharing a ``key`` must have the same URL. ``urls`` is scanned several times."""
        ngrams = urls.filter(F.col("url").contains("://")).select(
            key, _explode_ngrams(self.max_context)
        )
        probs = self.probabilities(checkpoint(ngrams.select("gram").distinct()))
        # Use fixed-point integers (millionths) so the sum does not depend on aggregation order.
        log_ratios = probs.select(
            "gram",
            F.round(F.log(F.col(BLOCK) / F.col(ALLOW)) * 1e6)
            .cast("long")
            .alias("ratio"),
        )
        scored_ngrams = lookup_join(ngrams, checkpoint(log_ratios), ["gram"], [key])
        scores = scored_ngrams.groupBy(key).agg(
            (F.sum("ratio") / F.count("*") / 1e6).alias("score")
        )
        return urls.join(scores, key, "left").select(*urls.columns, "score")

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return the smoothed probability of each n-gram's last character under each verdict's model.

        The n-grams must be distinct and of the highest order.
        """
        context = F.left("gram", F.length("gram") - 1).alias("context")
        context_counts = self.counts.groupBy(context).agg(
            *(F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS),
            *(
                F.count_if(F.col(verdict) > 0).alias(f"{verdict}_kinds")
                for verdict in VERDICTS
            ),
        )
        suffixes = F.posexplode(
            _ngram_suffixes(F.col("whole"), self.max_context)
        ).alias("order", "gram")
        levels = (
            ngrams.select(F.col("gram").alias("whole"))
            .select("whole", suffixes)
            .select("*", context)
        )
        levels = lookup_join(
            lookup_join(levels, self.counts, ["gram"], ["whole"]),
            context_counts,
            ["context"],
            ["whole"],
        )
        grouped = levels.groupBy("whole").agg(
            F.sort_array(F.collect_list(F.struct(*levels.columns))).alias("levels")
        )

        def smoothed_probability(verdict: str) -> Column:
            def interpolate(backoff_prob: Column, level: Column) -> Column:
                count, total, n_types = (
                    F.zeroifnull(level[verdict + suffix])
                    for suffix in ("", "_total", "_kinds")
                )
                return F.when(
                    total > 0, (count + n_types * backoff_prob) / (total + n_types)
                ).otherwise(backoff_prob)

            return F.aggregate("levels", F.lit(1 / len(ALPHABET)), interpolate).alias(
                verdict
            )

        return grouped.select(
            F.col("whole").alias("gram"), *map(smoothed_probability, VERDICTS)
        )


def calibrate_threshold(scored: DataFrame, false_block_cost: float) -> float:
    """Return the minimum-cost threshold for URLs with a known ``verdict``, midway between adjacent score buckets.

    Ties go to the highest threshold. If either verdict is missing, return 0, where both models are equally likely.
    """
    buckets = (
        scored.filter(F.col("score").isNotNull())
        .groupBy(F.round(F.col("score") * STEPS_PER_UNIT).alias("step"))
        .agg(
            *(
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            )
        )
    )
    buckets = sorted(buckets.collect(), reverse=True)
    n_allowed, n_blocked = (
        sum(bucket[verdict] for bucket in buckets) for verdict in VERDICTS
    )
    if not (n_allowed and n_blocked):
        return 0.0
    best_gain = 0.0
    threshold = math.inf
    false_positives = 0
    true_positives = 0
    for bucket, lower_bucket in zip(buckets, buckets[1:]):
        false_positives = false_positives + bucket[ALLOW]
        true_positives = true_positives + bucket[BLOCK]
        gain = (
            true_positives / n_blocked - false_block_cost * false_positives / n_allowed
        )
        if gain > best_gain:
            best_gain = gain
            threshold = (bucket.step + lower_bucket.step) / 2 / STEPS_PER_UNIT
    return threshold


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _explode_ngrams(max_context: int) -> Column:
    """Explode the normalised URL into n-grams, one per character plus one for the end marker."""
    normalised = F.translate(_ascii_lower(F.col("url")), string.digits, "0" * 10)
    padded = F.concat(
        F.lit("^" * max_context),
        F.regexp_replace(normalised, f"[^a-z0{SEPARATORS}]", "*"),
        F.lit("$"),
    )
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{max_context + 1}}}))"), 1)
    ).alias("gram")


def _ngram_suffixes(ngram: Column, max_context: int) -> Column:
    return F.array(
        *(F.right(ngram, F.lit(length)) for length in range(1, max_context + 2))
    )
