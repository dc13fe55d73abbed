"""Sample data sources to target mixture weights using hierarchical token budgets.

The token budget is allocated top-down over a tree of domain, language and source. Each node splits its budget
among its children by weight. A child's shortfall is redistributed to its siblings, and to other branches only
once all siblings are exhausted. Each leaf then samples its documents over one or more epochs, each with its own
seeded order, until its quota is met. Only the cutoff is computed, so the text column is never shuffled.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.corpus import WORD_PATTERN, text_or_empty
from lapsewise.operators.ordering import add_running_totals
from lapsewise.runtime import array_literal, checkpoint, create_local_df

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"
# Quotas are computed on the driver and then broadcast, so larger trees are rejected.
MAX_LEAVES = 100_000

type Leaf = tuple[str, str, str]


@dataclass(frozen=True)
class Recipe:
    """Target mixture configuration. Weights are relative to siblings and default to 1; 0 excludes a branch.

    The budget is ``budget_tokens`` if set, otherwise ``budget_share`` of the tokens in the corpus. Each leaf's
    quota is capped at ``max_epochs`` times its token count.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "general"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        weights = [weight for level in self._weights() for weight in level.values()]
        if not all(
            0 <= x < math.inf
            for x in (
                *weights,
                self.budget_tokens or 0,
                self.budget_share,
                self.max_epochs,
            )
        ):
            raise ValueError(
                "Weights, budget and epochs must be finite and not negative."
            )

    def quotas(self, token_counts: Mapping[Leaf, int]) -> dict[Leaf, int]:
        """Return each leaf's token quota. Quotas sum to the budget or the leaves' total capacity, whichever is less."""
        limits = {
            leaf: (
                int(n_tokens * self.max_epochs)
                if all(map(self._weight, range(len(LEVELS)), leaf))
                else 0
            )
            for leaf, n_tokens in token_counts.items()
        }

        def allocate_subtree(
            leaves: list[Leaf], depth: int, budget: int
        ) -> dict[Leaf, int]:
            if depth == len(LEVELS):
                return {leaves[0]: budget}
            children = {
                name: list(group)
                for name, group in itertools.groupby(leaves, lambda leaf: leaf[depth])
            }
            weights = [self._weight(depth, name) for name in children]
            shares = allocate_budget(
                budget,
                weights,
                [sum(map(limits.get, group)) for group in children.values()],
            )
            branches = (
                allocate_subtree(group, depth + 1, share)
                for group, share in zip(children.values(), shares)
            )
            return {
                leaf: quota for branch in branches for leaf, quota in branch.items()
            }

        default_budget = round(self.budget_share * sum(token_counts.values()))
        return allocate_subtree(
            sorted(token_counts),
            0,
            default_budget if self.budget_tokens is None else self.budget_tokens,
        )

    def leaf_columns(self) -> list[Column]:
        """Return column expressions for a document's domain, language and source."""
        lang, source = (
            F.coalesce(F.col(name).cast("string"), F.lit(UNKNOWN))
            for name in ("lang", "source")
        )
        domain_map = F.map_from_arrays(
            array_literal(self.domain_of_source, "string"),
            array_literal(self.domain_of_source.values(), "string"),
        )
        domain = F.coalesce(
            F.try_element_at(domain_map, source), F.lit(self.default_domain)
        )
        return [
            column.alias(name) for column, name in zip((domain, lang, source), LEVELS)
        ]

    def _weights(self) -> tuple[Mapping[str, float], ...]:
        return self.domain_weights, self.language_weights, self.source_weights

    def _weight(self, depth: int, name: str) -> Fraction:
        return Fraction(self._weights()[depth].get(name, 1))


def allocate_budget(
    budget: int, weights: Sequence[Fraction], limits: Sequence[int]
) -> list[int]:
    """Split the budget by weight into integer shares capped at ``limits``, using the largest remainder method."""
    exact_shares = [Fraction(0)] * len(weights)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: limits[i] / weights[i],
    ):
        exact_shares[i] = min(
            Fraction(limits[i]), remaining_budget * weights[i] / remaining_weight
        )
        remaining_budget = remaining_budget - exact_shares[i]
        remaining_weight = remaining_weight - weights[i]
    shares = [math.floor(share) for share in exact_shares]
    for i in sorted(range(len(shares)), key=lambda i: shares[i] - exact_shares[i])[
        : int(sum(exact_shares)) - sum(shares)
    ]:
        shares[i] += 1
    return shares


@dataclass(frozen=True)
class Mixture:
    """A recipe applied to one corpus. ``plan`` has one row per leaf, with its token count, quota and sampling cutoff."""

    recipe: Recipe
    sized: DataFrame
    plan: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, recipe: Recipe, n_tokens: Column | None = None
    ) -> Mixture:
        """Build the sampling plan for ``docs`` (doc_id, text, lang, source). ``n_tokens`` defaults to the word count.

        Documents are never truncated, so a leaf may exceed its quota by less than the length of its last document.
        A null language or source becomes ``unknown``. Null or empty texts count as zero tokens and are sampled like
        any other. Rows with the same id in a leaf, including null ids, share a shuffle key. Other columns are ignored
        regardless of name, and empty input produces no rows.
        """
        token_count = (
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            if n_tokens is None
            else F.greatest(n_tokens, F.lit(0))
        )
        doc_sizes = checkpoint(
            docs.select(
                _doc_id(),
                *recipe.leaf_columns(),
                token_count.cast("long").alias("n_tokens"),
            )
        )
        leaf_totals = (
            doc_sizes.groupBy(*LEVELS)
            .agg(F.sum("n_tokens"))
            .limit(MAX_LEAVES + 1)
            .collect()
        )
        if len(leaf_totals) > MAX_LEAVES:
            raise ValueError(
                f"More than {MAX_LEAVES} combinations of language and source; group the sources first."
            )

        token_counts = {tuple(leaf): total for *leaf, total in leaf_totals}
        budgets = create_local_df(
            docs.sparkSession,
            (
                (
                    *leaf,
                    leaf_id,
                    token_counts[leaf],
                    quota,
                    *divmod(quota, token_counts[leaf] or 1),
                )
                for leaf_id, (leaf, quota) in enumerate(
                    recipe.quotas(token_counts).items()
                )
            ),
            "domain string, lang string, source string, leaf int, supply long, quota long, full_epochs long, rest long",
        )
        cutoffs = _compute_sampling_cutoffs(
            doc_sizes, budgets.filter("rest > 0"), recipe.seed
        )
        return cls(
            recipe,
            doc_sizes,
            checkpoint(budgets.join(cutoffs, "leaf", "left").drop("leaf", "rest")),
        )

    def picks(self) -> DataFrame:
        """Return one row per sampled document and epoch: doc_id, leaf columns, n_tokens, epoch and ``turn`` (shuffle key)."""
        return self._readings(self.sized).select(
            "doc_id", *LEVELS, "n_tokens", "epoch", "turn"
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Return all columns of the ``docs`` the plan was built for, with each row repeated as often as it is sampled."""
        keyed_docs = docs.select(
            _doc_id(), *self.recipe.leaf_columns(), F.struct("*").alias("document")
        )
        return self._readings(keyed_docs).select("document.*")

    def _readings(self, df: DataFrame) -> DataFrame:
        epoch = F.col("epoch")
        full_epochs = F.col("full_epochs")
        return (
            df.join(F.broadcast(self.plan), list(LEVELS))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), full_epochs)))
            .withColumn("turn", _shuffle_key(epoch, self.recipe.seed))
            .filter((epoch < full_epochs) | (F.col("turn") <= F.col("last_turn")))
        )


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """For each leaf's final epoch, return the smallest shuffle key whose running token total meets the remaining quota."""
    shuffle_key = _shuffle_key(F.col("full_epochs"), seed).alias("turn")
    by_key = doc_sizes.join(F.broadcast(budgets), list(LEVELS)).groupBy(
        "leaf", "rest", shuffle_key
    )
    by_key = checkpoint(by_key.agg(F.sum("n_tokens").alias("n_tokens")))
    quota_met = add_running_totals(
        by_key, ["n_tokens"], order=["turn"], by=["leaf"]
    ).filter("n_tokens_running >= rest")
    return quota_met.groupBy("leaf").agg(F.min("turn").alias("last_turn"))


def _shuffle_key(epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("long"), epoch, "doc_id")


def _doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")
