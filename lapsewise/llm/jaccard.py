"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

With shingles ordered from rarest to most common, two sets with an overlap of o have their first l shared
shingles within the first size - o + l of each set. Each document chooses its own *level* l: a longer prefix reads
more posting lists, but requires more matches before a pair is verified. This follows Wang, Li and
Feng, "Can we beat the prefix filtering?" (SIGMOD 2012).

A positional filter generates a candidate pair only from the rarest shingle two sets share, and only if enough shingles
follow it in both. The rest of each prefix adds to the match count of existing candidates but generates no new ones.
Pages that share a template but are not near-duplicates are therefore pruned individually, before any pairs are formed.

A large cluster of near-duplicates has a quadratic number of edges. To find connected components, each member of a
long posting list is therefore first compared with a pivot, the list's most typical document. The prefix join then
skips pairs that are already connected and finds all remaining edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm import arrays
from lapsewise.llm.components import connected_components
from lapsewise.llm.corpus import bind_once, select_texts, text_or_empty
from lapsewise.llm.shingles import BUCKET_BYTES, shingle_sets
from lapsewise.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salted_lookup_join,
)
from lapsewise.operators.ordering import POSITION, number_rows
from lapsewise.runtime import checkpoint

LONG_POSTING_LIST_THRESHOLD = 16
POSTINGS_PER_TILE = 512
# Fixed cost of verifying a pair, on top of reading its bundles, measured in posting reads.
VERIFICATION_OVERHEAD = 8

_POSTING_SCHEMA = "doc_id long, size long, level long, typicality double, bundle long, weight long, position long"


@dataclass(frozen=True)
class JaccardJoin:
    """Prefix index over a corpus. Documents with identical shingle sets are represented by the smallest id.

    If ids are not unique, the index uses surrogate ids, and ``numbers`` maps each to its original id and text hash.
    """

    documents: DataFrame
    representatives: DataFrame
    postings: DataFrame
    percent: int
    numbers: DataFrame | None

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        percent: int = 75,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> JaccardJoin:
        """Index the distinct ``width``-word shingles of each full text, with A-Z lowercased.

        Two documents match if their Jaccard similarity is at least ``percent`` percent. A text with fewer than
        ``width`` words is a single shingle; a null, empty or blank text has no shingles and matches nothing.
        Duplicate rows count as one document, while different texts with the same id are separate documents, each
        with its own result row. Rows with a null id are excluded, other columns are ignored regardless of their
        names, and empty input produces empty results. Shingles are compared by their 64-bit hashes.
        """
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")
        texts = select_texts(docs).filter(F.col("doc_id").isNotNull())
        if surrogate_ids := _build_surrogate_ids_if_needed(texts):
            texts = lookup_join(
                texts.withColumn("variant", _text_hash()),
                surrogate_ids,
                ["doc_id", "variant"],
            )
            texts = texts.select(F.col(POSITION).alias("doc_id"), "text")
        sets = shingle_sets(texts, width, bucket_bytes).withColumn(
            "shared", _array_sum(F.col("bundles.weight"))
        )
        sets = sets.withColumn("size", F.greatest("size", "shared"))
        can_match = (F.col("shared") > 0) & (
            100 * F.col("shared") >= percent * F.col("size")
        )
        # A set containing shingles unique to its document cannot equal any other set.
        content = F.struct(
            "bundles",
            F.when(F.col("shared") < F.col("size"), F.col("doc_id")).alias("owner"),
        )
        sets = checkpoint(
            sets.select(
                "doc_id",
                "size",
                F.when(can_match, F.unhex(F.sha2(F.to_json(content), 256))).alias(
                    "content"
                ),
                F.when(can_match, F.col("bundles")).alias("bundles"),
            )
        )
        matchable = sets.filter(F.col("content").isNotNull())
        representative_ids = (
            matchable.groupBy("content")
            .agg(F.min("doc_id").alias("doc_id"))
            .select("doc_id")
        )
        representatives = checkpoint(
            matchable.join(representative_ids, "doc_id", "left_semi")
        )
        return cls(
            sets.drop("bundles"),
            representatives,
            checkpoint(_build_prefix_postings(representatives, percent)),
            percent,
            surrogate_ids,
        )

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative`` for every document."""
        labels = self.representatives.select(
            "content", F.col("doc_id").alias("representative")
        )
        return self._with_ids(
            self._label_documents(labels, "representative"), "doc_id", "representative"
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives: ``left_id`` <= ``right_id``, ``n_shared`` and ``n_union``."""
        edges = self._verify(
            self._candidates(self.postings.withColumn("group", F.col("doc_id")))
        )
        return self._with_ids(edges, "left_id", "right_id")

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component)."""
        return self._with_ids(self._components(), "doc_id", "component_id")

    def without_near_copies(self, docs: DataFrame) -> DataFrame:
        """Filter the indexed ``docs`` to the first document of each component, plus any rows with a null id."""
        duplicates = (
            self._components()
            .filter(F.col("doc_id") != F.col("component_id"))
            .select("doc_id")
        )
        if self.numbers:
            duplicates = self.numbers.join(duplicates.toDF(POSITION), POSITION).drop(
                POSITION
            )
        rows = docs.select(
            F.col("doc_id").cast("long"),
            _text_hash().alias("variant"),
            F.struct("*").alias("document"),
        )
        return rows.join(
            broadcast_if_small(checkpoint(duplicates)), duplicates.columns, "left_anti"
        ).select("document.*")

    def _with_ids(self, df: DataFrame, *columns: str) -> DataFrame:
        for name in columns if self.numbers else ():
            id_lookup = self.numbers.select(
                F.col(POSITION).alias(name), F.col("doc_id").alias("id")
            )
            df = (
                lookup_join(checkpoint(df), id_lookup, [name])
                .withColumn(name, F.col("id"))
                .drop("id")
            )
        return df

    def _components(self) -> DataFrame:
        edge_cols = ["left_id", "right_id"]
        seed_clusters = connected_components(
            self._verify(self._pairs_with_typical()).select(edge_cols)
        ).toDF("doc_id", "group")
        grouped = self.postings.join(seed_clusters, "doc_id", "left").withColumn(
            "group", F.coalesce("group", "doc_id")
        )
        remaining_edges = self._verify(self._candidates(checkpoint(grouped))).select(
            edge_cols
        )
        roots = connected_components(remaining_edges.union(seed_clusters)).toDF(
            "doc_id", "root"
        )
        labels = self.representatives.join(roots, "doc_id", "left")
        labels = labels.select(
            "content", F.coalesce("root", "doc_id").alias("component_id")
        )
        return self._label_documents(labels, "component_id")

    def _label_documents(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Assign each document the label of its shingle set, or its own id if the set cannot match any other."""
        is_indexed = F.col("content").isNotNull()
        labeled = salted_lookup_join(
            self.documents.filter(is_indexed), labels, ["content"], ["doc_id"]
        )
        singletons = self.documents.filter(~is_indexed).withColumn(
            label_col, F.col("doc_id")
        )
        return labeled.unionByName(singletons).select(
            "doc_id", F.col("size").alias("n_shingles"), label_col
        )

    def _pairs_with_typical(self) -> DataFrame:
        pivot_id = F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("typical")
        list_stats = self.postings.groupBy("bundle").agg(
            pivot_id, F.count("*").alias("length")
        )
        with_pivot = salted_lookup_join(
            self.postings,
            list_stats.filter(F.col("length") > LONG_POSTING_LIST_THRESHOLD),
            ["bundle"],
            ["doc_id"],
        )
        return (
            with_pivot.filter(F.col("doc_id") != F.col("typical"))
            .select(_ordered_pair("doc_id", "typical"))
            .distinct()
        )

    def _meetings(self, postings: DataFrame) -> DataFrame:
        """Self-join each posting list, pairing probe ``x`` (the larger set) with its potential candidates ``y``.

        A posting's ``reach`` is the largest partner size for which the shingles from its position onward could meet
        the threshold. A posting is on the indexed side if its reach is at least its own size, and on the probe side
        if its reach is at least the smallest indexed size. Postings in a list's largest group are not joined with
        each other, and long lists are split into tiles.
        """
        reach = F.expr(
            f"(size - position) * {100 + self.percent} div {self.percent} - size"
        )
        eligible = postings.withColumn("reach", reach).filter(
            100 * F.col("reach") >= self.percent * F.col("size")
        )
        indexed_size = F.when(F.col("reach") >= F.col("size"), F.col("size"))
        group_stats = eligible.groupBy("bundle", "group").agg(
            F.count("*").alias("n"),
            F.count(indexed_size).alias("n_listed"),
            F.min(indexed_size).alias("least_size"),
        )
        largest_group = F.max(F.struct("n", "group", "n_listed"))
        list_stats = group_stats.groupBy("bundle").agg(
            largest_group.group.alias("largest"),
            F.ceil(largest_group.n_listed / POSTINGS_PER_TILE).alias("inner_tiles"),
            F.ceil(
                (F.sum("n_listed") - largest_group.n_listed) / POSTINGS_PER_TILE
            ).alias("outer_tiles"),
            F.when(F.count("*") > 1, F.min("least_size")).alias("least_size"),
        )
        joinable = checkpoint(
            salted_lookup_join(
                eligible, list_stats.dropna(), ["bundle"], ["doc_id"]
            ).filter("reach >= least_size")
        )

        in_largest_group = F.col("group") == F.col("largest")
        inner_tiles = F.col("inner_tiles")
        outer_tiles = F.col("outer_tiles")
        n_probe_tiles = F.when(in_largest_group, outer_tiles).otherwise(
            outer_tiles + inner_tiles
        )
        salt = F.xxhash64("doc_id")
        probes = joinable.filter(n_probe_tiles > 0).withColumn(
            "tile", F.explode(F.sequence(F.lit(0), n_probe_tiles - 1))
        )
        assigned_tile = F.when(
            in_largest_group, outer_tiles + F.pmod(salt, inner_tiles)
        ).otherwise(F.pmod(salt, outer_tiles))
        indexed = joinable.filter(indexed_size.isNotNull()).withColumn(
            "tile", assigned_tile
        )
        return probes.alias("x").join(
            indexed.alias("y").hint("merge"), ["bundle", "tile"]
        )

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Return cross-group candidate pairs whose prefix overlap is at least the lower of their two levels."""
        pair_filter = "x.group != y.group AND (y.size, y.doc_id) < (x.size, x.doc_id) AND y.size <= x.reach"
        pairs = (
            self._meetings(postings)
            .filter(pair_filter)
            .filter("x.size <= y.reach")
            .select(_ordered_pair("x.doc_id", "y.doc_id"))
        )
        prefix = F.collect_list(F.struct("bundle", "weight")).alias("bundles")
        overlaps = _compute_overlaps(
            pairs.distinct(),
            postings.groupBy("doc_id", "level").agg(prefix),
            level=F.min("level"),
        )
        return overlaps.filter("n_shared >= level").select("left_id", "right_id")

    def _verify(self, pairs: DataFrame) -> DataFrame:
        weighted_bundles = F.arrays_zip("bundles.bundle", "bundles.weight").alias(
            "bundles"
        )
        overlaps = _compute_overlaps(
            pairs,
            self.representatives.select("doc_id", "size", weighted_bundles),
            sizes=F.sum("size"),
        )
        overlaps = overlaps.withColumn(
            "n_union", F.col("sizes") - F.col("n_shared")
        ).drop("sizes")
        return overlaps.filter(
            100 * F.col("n_shared") >= self.percent * F.col("n_union")
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns regardless of their names.

    Rows with a null id or no words are kept, as are duplicates of a kept row. Different texts with the same id are
    evaluated independently.
    """
    return JaccardJoin.of(docs, width, percent, bucket_bytes).without_near_copies(docs)


def choose_prefix(
    size: int, doc_freqs: np.ndarray, weights: np.ndarray, percent: int
) -> tuple[int, int]:
    """Return the length (in bundles, rarest first) and level of a set's lowest-cost prefix.

    Reading a bundle's posting list costs one unit per other document in it. Documents in the posting lists of the
    shortest prefix are assumed to need verification whenever that bundle's weight alone reaches the level.
    """
    min_overlap = -(-percent * size // 100)
    levels = np.cumsum(weights) - (weights.sum() - min_overlap)
    min_length = int(np.searchsorted(levels, 1)) + 1
    weight_order = np.argsort(weights[:min_length])
    cumulative_postings = arrays.lengths_to_offsets(doc_freqs[weight_order] - 1)
    n_candidates = (
        cumulative_postings[-1]
        - cumulative_postings[np.searchsorted(weights[weight_order], levels)]
    )
    costs = np.cumsum(doc_freqs - 1) + n_candidates * (
        VERIFICATION_OVERHEAD + 2 * len(weights)
    )
    length = min_length + int(np.argmin(costs[min_length - 1 :]))
    return length, int(levels[length - 1])


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Return one posting per bundle in each set's prefix. ``position`` is the number of shingles preceding it."""

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "bundles"):
            doc_freqs, bundles, weights = (
                field.to_numpy() for field in batch["bundles"].flatten().flatten()
            )
            offsets = arrays.lengths_to_offsets(
                batch["bundles"].value_lengths().to_numpy()
            )
            sizes = batch["size"].to_numpy()
            cumulative_weights = arrays.lengths_to_offsets(weights)
            per_set_args = zip(
                sizes, np.split(doc_freqs, offsets[1:]), np.split(weights, offsets[1:])
            )
            lengths, levels = np.array(
                [choose_prefix(*args, percent) for args in per_set_args]
            ).T
            typicality = (
                np.add.reduceat(weights * np.log(doc_freqs), offsets[:-1]) / sizes
            )
            row_idx = np.repeat(np.arange(len(sizes)), lengths)
            bundle_idx = arrays.concat_ranges(offsets[:-1], lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "size": sizes[row_idx],
                    "level": levels[row_idx],
                    "typicality": typicality[row_idx],
                    "bundle": bundles[bundle_idx],
                    "weight": weights[bundle_idx],
                    "position": sizes[row_idx]
                    - (
                        cumulative_weights[offsets[row_idx + 1]]
                        - cumulative_weights[bundle_idx]
                    ),
                }
            )

    return sets.select("doc_id", "size", "bundles").mapInArrow(
        generate_postings, _POSTING_SCHEMA
    )


def _build_surrogate_ids_if_needed(texts: DataFrame) -> DataFrame | None:
    if texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return None
    variants = checkpoint(
        texts.select("doc_id", _text_hash().alias("variant")).distinct()
    )
    return checkpoint(number_rows(variants, variants.columns).rows)


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _compute_overlaps(
    pairs: DataFrame, sets: DataFrame, **aggregations: Column
) -> DataFrame:
    """Return each pair with ``n_shared``, the total weight of its common ``bundles``, and ``aggregations`` over both sets."""
    endpoints = checkpoint(pairs).withColumn(
        "doc_id", F.explode(F.array("left_id", "right_id"))
    )
    aggregations["bundles"] = F.flatten(F.collect_list("bundles"))
    pair_sets = salted_lookup_join(endpoints, sets, ["doc_id"]).groupBy(
        "left_id", "right_id"
    )
    pair_sets = pair_sets.agg(
        *(aggregate.alias(name) for name, aggregate in aggregations.items())
    )
    shared_bundles = bind_once(
        F.sort_array("bundles"),
        lambda sorted_bundles: F.filter(
            sorted_bundles, lambda x, i: x == F.get(sorted_bundles, i + 1)
        ),
    )
    # The explode blocks predicate pushdown, so the overlap is computed only once.
    return pair_sets.withColumn(
        "n_shared", F.explode(F.array(_array_sum(shared_bundles.weight)))
    ).drop("bundles")


def _ordered_pair(first_col: str, second_col: str) -> list[Column]:
    return [
        F.least(first_col, second_col).alias("left_id"),
        F.greatest(first_col, second_col).alias("right_id"),
    ]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
