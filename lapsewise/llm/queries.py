"""Entry points that run each corpus operator on a directory of tables with production settings.

The jobs return one compact row per document, with digests in place of texts and token lists. When ``output``
is set, they also publish that result there, alongside any data the operator persists.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm import bpe, packing, pii, quality, shingles, substrings
from lapsewise.llm.chunks import resolve_tokenizer_path
from lapsewise.llm.conversations import ConversationRepair
from lapsewise.llm.divergence import SourceProfiles
from lapsewise.llm.exact_dedup import find_exact_duplicates
from lapsewise.llm.jaccard import JaccardJoin
from lapsewise.llm.mixing import Mixture, Recipe
from lapsewise.llm.sharding import SlotMap, assign_shards, write_shards
from lapsewise.llm.token_store import TokenStore
from lapsewise.llm.tokens import token_count
from lapsewise.llm.url_filter import UrlRule, classify_urls
from lapsewise.runtime import ensure_min_parallelism, stage, resolve_work_dir
from lapsewise.sources.tables import read_table
from lapsewise.sources.versions import publish_outputs, publish, read_published

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
N_SHARDS = 40
SEQUENCE_TOKENS = 1024

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Limits the bulk source to 20% and English to 50% of the tokens, with at most two epochs per document.
TRAINING_RECIPE = Recipe(
    domain_of_source={"src0": "bulk"} | {f"src{i}": "core" for i in range(1, 10)},
    domain_weights={"bulk": 2, "core": 5, "general": 3},
    language_weights={"en": 3},
    max_epochs=2,
)


def quality_verdicts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Persist each document's quality metrics and rule failures, then apply the prose quality policy."""
    metrics_path = f"{resolve_work_dir(spark, output)}/quality_ledger"
    publish(
        quality.compute_quality_metrics(read_table(spark, source, "documents")),
        metrics_path,
    )
    metrics = read_published(spark, metrics_path)
    verdicts = quality.apply_policy(metrics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (quality.BASE_POLICY.violations() != 0).alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )
    return publish_outputs(
        output,
        "quality_verdicts",
        verdicts,
        rule_ablations=lambda: quality.compute_rule_ablations(metrics),
    )


def exact_copies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Map each document to the one to keep among its exact duplicates: the one with the largest id."""
    return publish_outputs(
        output,
        "exact_copies",
        find_exact_duplicates(read_table(spark, source, "documents")),
    )


def bpe_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Encode and decode each document with the word vocabulary, returning digests of the ids and decoded text."""
    round_trip = bpe.encode_and_decode(
        read_table(spark, source, "documents"), resolve_tokenizer_path(WORD_VOCABULARY)
    )
    return publish_outputs(
        output, "bpe_round_trip", round_trip.select("doc_id", *token_digest_columns())
    )


def token_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents to Parquet as token ids, then read them back to report each one's offset and checksum."""
    docs = read_table(spark, source, "documents")
    store_path = f"{resolve_work_dir(spark, output)}/token_store"
    stored_docs = TokenStore.write(
        docs, store_path, resolve_tokenizer_path(BYTE_VOCABULARY), END_OF_DOCUMENT_ID
    ).documents()
    checksums = stored_docs.mapInArrow(
        _with_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    return publish_outputs(output, "token_files", checksums)


def url_verdicts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to character models trained on the rule-labeled URLs."""
    return publish_outputs(
        output,
        "url_verdicts",
        classify_urls(read_table(spark, source, "pages"), URL_RULES),
    )


def jaccard_components(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    bucket_bytes: int = shingles.BUCKET_BYTES,
) -> DataFrame:
    """Find connected components of documents whose five-word shingle sets have Jaccard similarity of at least 0.75."""
    join = JaccardJoin.of(
        read_table(spark, source, "documents"), bucket_bytes=bucket_bytes
    )
    return publish_outputs(output, "jaccard_components", join.components())


def source_mixture(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    recipe: Recipe = TRAINING_RECIPE,
) -> DataFrame:
    """Sample documents, repeating some, to meet the target token share of each domain, language and source."""
    docs = ensure_min_parallelism(read_table(spark, source, "documents"), "doc_id")
    mixture = Mixture.of(
        docs, recipe, token_count(spark, resolve_tokenizer_path(BYTE_VOCABULARY))
    )
    return publish_outputs(
        output, "source_mixture", mixture.picks(), mixture_plan=lambda: mixture.plan
    )


def shard_assignment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign the documents to 40 shards of nearly equal size in bytes.

    When ``output`` is set, the shards are written there, and later runs update the stored slot map.
    """
    docs = read_table(spark, source, "documents")
    slot_map_path = f"{resolve_work_dir(spark, output)}/slot_map"
    assignments = assign_shards(docs, N_SHARDS, slot_map_path).select(
        *(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            F.col("position").alias("slot"),
        ),
        *(F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version"),
    )
    if output is not None:
        write_shards(docs, SlotMap.load(spark, slot_map_path), f"{output}/shards")
    return publish_outputs(output, "shard_assignment", assignments)


def personal_data(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Detect email addresses, IP addresses, card numbers and phone numbers by pattern and by learned context."""

    def count_spans(pii_type: pii.PiiType) -> Column:
        return (
            F.size(F.filter("sure_spans", lambda span: span.kind == pii_type.name))
            .cast("long")
            .alias(f"n_{pii_type.name}")
        )

    def serialize_spans(col_name: str) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                col_name, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    detections = pii.detect_pii(read_table(spark, source, "documents"))
    digests = F.sha2(serialize_spans("sure_spans"), 256).alias(
        "base_sha256"
    ), serialize_spans("spans").alias("spans")
    return publish_outputs(
        output,
        "personal_data",
        detections.select("doc_id", *map(count_spans, pii.PII_TYPES), *digests),
    )


def repeated_passages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    bucket_bytes: int = substrings.BUCKET_BYTES,
) -> DataFrame:
    """Remove passages of 20 or more words that occurred earlier, returning a digest of the remaining text."""
    deduplicated = substrings.remove_repeats(
        read_table(spark, source, "documents"), bucket_bytes=bucket_bytes
    )
    digests = deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
    return publish_outputs(output, "repeated_passages", digests)


def packed_sequences(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Bin-pack all documents into sequences of 1,024 tokens, returning each piece's position and checksum.

    When ``output`` is set, the packed sequences are also published.
    """
    docs = read_table(spark, source, "documents")
    pieces = packing.tokenize_and_split(
        docs,
        resolve_tokenizer_path(BYTE_VOCABULARY),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    if output is None:
        return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)
    packed = stage(packing.pack_pieces(pieces, SEQUENCE_TOKENS))
    return publish_outputs(
        output,
        "packed_pieces",
        packed.drop("ids"),
        sequences=lambda: packing.build_sequences(packed),
    )


def repaired_conversations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count each conversation's errors and find its minimum-cost repair. With ``output``, publish the repaired turns."""
    repair = ConversationRepair.of(read_table(spark, source, "conversations"))
    return publish_outputs(
        output, "conversation_repairs", repair.report(), repaired_turns=repair.turns
    )


def source_divergence(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """For each language and source, rank the other sources by divergence and list the 200 most overrepresented terms."""
    return publish_outputs(
        output,
        "source_divergence",
        SourceProfiles.of(read_table(spark, source, "documents")).audit(),
    )


def token_digest_columns() -> list[Column]:
    """Return the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for a tokenizer round trip."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = batch["ids"].values.to_numpy(), batch["ids"].offsets.to_numpy()
        checksums = [
            zlib.crc32(ids[start:end].astype("<u4"))
            for start, end in zip(offsets, offsets[1:])
        ]
        yield batch.drop_columns(["ids"]).append_column(
            "ids_crc32", pa.array(np.array(checksums, np.int64))
        )
