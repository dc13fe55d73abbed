"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but
the last preserve the input columns, regardless of their names. Every stage accepts an empty table and treats
null text as empty. See the individual operators for how duplicate rows and null ids are handled.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lapsewise.llm import bpe
from lapsewise.llm.chunks import resolve_tokenizer_path
from lapsewise.llm.exact_dedup import drop_exact_duplicates
from lapsewise.llm.jaccard import drop_near_duplicates
from lapsewise.llm.mixing import Mixture, Recipe
from lapsewise.llm.quality import filter_by_policy
from lapsewise.llm.queries import TRAINING_RECIPE, WORD_VOCABULARY, token_digest_columns
from lapsewise.llm.tokens import token_count
from lapsewise.runtime import ensure_min_parallelism, resolve_work_dir
from lapsewise.sources.tables import read_table
from lapsewise.sources.versions import publish, read_published

# Mixing follows deduplication, so approximate the target weights by downsampling rather than upsampling.
SINGLE_EPOCH_RECIPE = replace(TRAINING_RECIPE, max_epochs=1, budget_share=0.8)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the prose quality policy, including all documents without text."""
    return filter_by_policy(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.75 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    recipe: Recipe = SINGLE_EPOCH_RECIPE,
) -> DataFrame:
    """Sample to the recipe's token budget (80% by default), matching its source weights as closely as possible."""
    n_tokens = token_count(spark, resolve_tokenizer_path(WORD_VOCABULARY))
    return Mixture.of(ensure_min_parallelism(docs, "doc_id"), recipe, n_tokens).take(
        docs
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded text."""
    return bpe.encode_and_decode(docs, resolve_tokenizer_path(WORD_VOCABULARY)).select(
        "doc_id", *token_digest_columns(), "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    recipe: Recipe = SINGLE_EPOCH_RECIPE,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, mixing sources according to ``recipe``.

    Each stage's result is published as Parquet under ``output`` (default: the shared directory) and read
    back by the next stage, so losing an executor never requires recomputing more than one stage.
    """
    work_dir = resolve_work_dir(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = {"recipe": recipe} if stage is mix_sources else {}
        publish(stage(spark, docs, sf_dir, **stage_kwargs), f"{work_dir}/{name}")
        docs = read_published(spark, f"{work_dir}/{name}")
    return docs
