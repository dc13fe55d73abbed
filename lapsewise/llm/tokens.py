"""Token ids and token counts from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsewise.llm.arrays import to_list_array, slice_batches
from lapsewise.llm.chunks import ChunkedEncoder, broadcast_tokenizer
from lapsewise.llm.corpus import text_or_empty


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], ChunkedEncoder]:
    """Broadcast the tokenizer and return a function that tasks call to get an encoder.

    The encoder does not truncate, pad or add special tokens.
    """
    return broadcast_tokenizer(
        spark, Path(tokenizer_path).read_text(encoding="utf-8"), _build_library_encoder
    )


def encode_with_end_id(
    encoder: ChunkedEncoder, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the texts, appending ``end_id`` to each, and return the flattened ids and per-text token counts."""
    encoded = encoder.encode(texts)
    offsets = encoded.offsets.to_numpy()
    return (
        np.insert(encoded.values.to_numpy(), offsets[1:], end_id),
        np.diff(offsets).astype(np.int64) + 1,
    )


def token_count(spark: SparkSession, tokenizer_path: str) -> Column:
    """Return a column with the token count of each full ``text``, or 0 if it is null."""
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    @F.arrow_udf("int")
    def count(texts: pa.Array) -> pa.Array:
        counts = (
            get_encoder().encode(batch["text"]).value_lengths()
            for batch in slice_batches([pa.record_batch({"text": texts})])
        )
        return pa.chunked_array(counts, pa.int32()).combine_chunks()

    return count(text_or_empty())


def _build_library_encoder(definition: str) -> ChunkedEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        encoded = tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(chunks)
        )
        return to_list_array(np.array(encoded.ids, np.int32), counts)

    return ChunkedEncoder(definition, encode_chunks)
