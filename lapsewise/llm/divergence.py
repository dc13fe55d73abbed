"""Chi-square divergence between the vocabularies of sources within a language, in exact integer arithmetic.

A term's contribution to the divergence of two sources depends only on its count in each. Each source therefore has
one bitset of term ids per distinct count (a *count level*). The popcount of two bitsets' AND is the number of terms
with that pair of counts, so their contribution is computed only once. The zero level is the complement of the others.

Bitsets are stored sparsely, as their nonzero 64-bit words. Term ids are assigned in frequency order, so the terms in
one word span few levels, and the long tail of rare terms costs only a few operations per 64 terms.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm import arrays
from lapsewise.llm.corpus import (
    estimate_num_partitions,
    total_text_bytes,
    text_or_empty,
)
from lapsewise.operators.joins import broadcast_if_small, lookup_join
from lapsewise.operators.ordering import add_running_totals
from lapsewise.runtime import checkpoint, ensure_min_parallelism, stage

# Probabilities are fixed-point integers, in parts per billion.
SCALE = 1_000_000_000
SOURCES_PER_TILE = 64
COUNTED_BYTES, BLOCK_BYTES = 8 << 20, 256 << 20

GROUP_COLUMNS = ["lang", "source"]

# Lowercase A-Z and replace every non-letter ASCII character with a space.
_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_NORMALIZATION_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()


@dataclass(frozen=True)
class SourceProfiles:
    """Term ``counts`` per (language, source) group, and the ``groups`` with their totals.

    A term's add-one smoothed probability in a group or language is ``1 + floor(SCALE * (count + 1) / mass)``, where
    *mass* is the sum of ``count + 1`` over the language's vocabulary. The divergence of probability p from
    probability q is ``floor((p - q)^2 / q)``.
    """

    counts: DataFrame
    groups: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, min_documents: int = 3) -> SourceProfiles:
        """Build term profiles from ``docs`` (text, lang, source).

        A language's vocabulary consists of the terms that occur in at least ``min_documents`` of its documents.
        A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A null text, language or
        source is treated as empty, and long texts are not truncated. Every row counts as a document, including
        duplicates. Groups with no terms are still included. Other columns are ignored regardless of their names,
        and empty input produces no rows.
        """
        group_cols = (
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in GROUP_COLUMNS
        )
        texts = docs.select(*group_cols, text_or_empty().alias("text"))
        counts = stage(_count_frequent_terms(texts, min_documents))

        zero_counts = texts.select(
            *GROUP_COLUMNS, F.lit(0).alias("count"), F.lit(False).alias("is_first")
        )
        totals = zero_counts.unionByName(counts.select(zero_counts.columns)).groupBy(
            *GROUP_COLUMNS
        )
        totals = totals.agg(
            F.sum("count").alias("uses"),
            F.count_if("is_first").alias("terms"),
            F.lit(1).alias("one"),
        )
        groups = add_running_totals(
            checkpoint(totals), ["uses", "terms", "one"], order=["source"], by=["lang"]
        ).select(
            *GROUP_COLUMNS,
            (F.col("one_running") - 1).cast("int").alias("source_no"),
            F.col("one_total").cast("int").alias("n_sources"),
            (F.col("uses") + F.col("terms_total")).alias("mass"),
            (F.col("uses_total") + F.col("terms_total")).alias("lang_mass"),
        )
        return cls(counts, checkpoint(groups))

    def bitsets(self) -> DataFrame:
        """Return the term bitset for each group and ``count`` (including zero), as one row of ``bits`` per ``word``."""
        term_bit = F.expr("shiftleft(1L, cast(term_id % 64 AS int))")
        levels = self.counts.groupBy(
            *GROUP_COLUMNS, "count", F.shiftright("term_id", 6).alias("word")
        )
        levels = stage(levels.agg(F.bit_or(term_bit).alias("bits")))
        all_terms = levels.groupBy("lang", "word").agg(F.bit_or("bits").alias("bits"))
        all_terms = all_terms.join(
            broadcast_if_small(self.groups.select(GROUP_COLUMNS)), "lang"
        )
        absent_terms = all_terms.unionByName(levels.drop("count")).groupBy(
            *GROUP_COLUMNS, "word"
        )
        absent_terms = absent_terms.agg(
            F.lit(0).alias("count"), F.bit_xor("bits").alias("bits")
        )
        return levels.unionByName(absent_terms.filter("bits != 0"))

    def pair_divergences(self) -> DataFrame:
        """Return each source's divergence (``value``) from each other source (``item``) in its language, with a ``rank``.

        Bitsets are joined by word and tile of sources, so no task has to hold an entire source or language.
        """
        levels = lookup_join(
            self.bitsets(), self.groups, GROUP_COLUMNS, ["word"]
        ).withColumn("share", _scaled_probability("count", "mass"))
        # Add a sentinel word that is identical for all sources, so a language with no terms still produces its pairs.
        sentinels = self.groups.withColumns(
            {"word": F.lit(-1), "bits": F.lit(1), "share": F.lit(1)}
        )
        columns = "lang", "word", "source_no", "n_sources", "bits", "share"
        levels = stage(levels.select(*columns).unionByName(sentinels.select(*columns)))

        source_tile, last_tile = (
            F.expr(f"({index}) div {SOURCES_PER_TILE}")
            for index in ("source_no", "n_sources - 1")
        )
        left = levels.withColumn(
            "tile", F.explode(F.sequence(source_tile, last_tile))
        ).alias("a")
        right = levels.withColumn("tile", source_tile).alias("b").hint("merge")
        shared_bits = F.col("a.bits").bitwiseAND(F.col("b.bits"))
        p = F.col("a.share")
        q = F.col("b.share")
        overlaps = (
            left.join(right, ["lang", "word", "tile"])
            .filter("a.source_no < b.source_no")
            .filter(shared_bits != 0)
        )
        divergences = overlaps.groupBy(
            "lang",
            F.col("a.source_no").alias("one"),
            F.col("b.source_no").alias("other"),
        ).agg(
            F.sum(F.bit_count(shared_bits) * _chi_square_term(p, q)).alias("there"),
            F.sum(F.bit_count(shared_bits) * _chi_square_term(q, p)).alias("back"),
        )
        pairs = divergences.select(
            "lang",
            F.expr(
                "stack(2, one, other, there, other, one, back) AS (one, other, value)"
            ),
        )
        source_names = broadcast_if_small(
            self.groups.select("lang", "source_no", "source")
        )
        for index_col, name_col in (("one", "source"), ("other", "item")):
            pairs = pairs.join(
                source_names.toDF("lang", index_col, name_col), ["lang", index_col]
            )
        return _rank_items(pairs)

    def overused_terms(self, n_terms: int = 200) -> DataFrame:
        """Return each group's most overrepresented terms (``item``), by divergence (``value``) from its language."""
        p = _scaled_probability("count", "mass")
        q = _scaled_probability("lang_count", "lang_mass")
        overused = (
            lookup_join(self.counts, self.groups, GROUP_COLUMNS, ["term_id"])
            .withColumns({"p": p, "q": q})
            .filter("p > q")
        )
        terms = overused.withColumns(
            {"item": F.col("term"), "value": _chi_square_term(F.col("p"), F.col("q"))}
        )
        # For rank limits up to 1,000, Spark applies the top-k filter within each task before the shuffle.
        return _rank_items(terms).filter(F.col("rank") <= n_terms)

    def audit(self, n_terms: int = 200) -> DataFrame:
        """Union the pair and term reports, labeled by ``part``. Rank 1 is the highest value; ties are broken by item."""
        pairs = self.pair_divergences().withColumn("part", F.lit("pair"))
        terms = self.overused_terms(n_terms).withColumn("part", F.lit("term"))
        return pairs.unionByName(terms).select(
            *GROUP_COLUMNS, "part", "item", "value", "rank"
        )


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return the per-group ``count``, ``term_id`` and ``lang_count`` of terms that meet ``min_documents``.

    Terms are hash-partitioned into blocks, so a single shuffle covers counting, filtering and id assignment.
    """
    n_blocks = estimate_num_partitions(
        texts.sparkSession, total_text_bytes(texts), BLOCK_BYTES
    )
    partial_counts = ensure_min_parallelism(texts, "text").mapInArrow(
        _count_terms,
        "lang string, source string, term string, count long, documents long",
    )
    blocks = partial_counts.withColumn(
        "block", F.pmod(F.hash("term"), F.lit(n_blocks))
    ).repartitionById(n_blocks, "block")
    counts = blocks.groupBy("block", *GROUP_COLUMNS, "term").agg(
        *(F.sum(name).alias(name) for name in ("count", "documents"))
    )

    term_window = Window.partitionBy("block", "lang", "term").orderBy("source")
    full_term_window = term_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    term_stats = {
        "lang_count": F.sum("count").over(full_term_window),
        "documents": F.sum("documents").over(full_term_window),
        "is_first": F.row_number().over(term_window) == 1,
    }
    frequent_terms = counts.withColumns(term_stats).filter(
        F.col("documents") >= min_documents
    )
    local_id = (
        F.dense_rank().over(
            Window.partitionBy("block", "lang").orderBy("lang_count", "term")
        )
        - 1
    )
    return frequent_terms.withColumn(
        "term_id", F.shiftleft(F.col("block").cast("long"), 32) + local_id
    ).drop("block", "documents")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, size=COUNTED_BYTES):
        texts = pa.concat_arrays([batch["text"]])
        _, offsets, data = texts.buffers()
        normalized = pa.py_buffer(data.to_pybytes().translate(_NORMALIZATION_TABLE))
        words = arrays.WordBatch.of(
            pa.Array.from_buffers(texts.type, len(texts), [None, offsets, normalized])
        )
        encoded = words.values.dictionary_encode()
        doc_term_keys = (
            np.repeat(np.arange(len(batch)) << 32, words.counts)
            | encoded.indices.to_numpy()
        )
        doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
        groups = {
            name: batch[name].dictionary_encode().take(doc_term_keys >> 32)
            for name in GROUP_COLUMNS
        }
        table = pa.table(
            {**groups, "term": doc_term_keys.astype(np.int32), "n": counts}
        )
        totals = table.group_by([*GROUP_COLUMNS, "term"], use_threads=False).aggregate(
            [("n", "sum"), ("n", "count")]
        )
        totals = totals.sort_by("term")
        columns = [
            *(totals[name].cast(pa.string()) for name in GROUP_COLUMNS),
            encoded.dictionary.take(totals["term"]),
        ]
        columns += [totals["n_sum"], totals["n_count"]]
        yield from pa.table(
            columns, names=[*GROUP_COLUMNS, "term", "count", "documents"]
        ).to_batches(max_chunksize=1 << 16)


def _scaled_probability(count_col: str, mass_col: str) -> Column:
    """Return the smoothed fixed-point probability of a term.

    Counts above roughly nine billion would overflow a long, so they fall back to slower decimal arithmetic.
    """
    long_expr = f"try_multiply({count_col} + 1L, {SCALE}) div {mass_col}"
    return F.expr(
        f"1 + coalesce({long_expr}, cast({count_col} + 1 AS decimal(20, 0)) * {SCALE} div {mass_col})"
    )


def _chi_square_term(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _rank_items(values: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*GROUP_COLUMNS).orderBy(F.desc("value"), "item")
    )
    return values.select(*GROUP_COLUMNS, "item", "value", rank.alias("rank"))
