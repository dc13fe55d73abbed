"""Cached tokenisation whose cost scales with the number of distinct words in a corpus.

In most tokenizers, a token never spans the space before a word or a letter-to-punctuation boundary.
Texts can therefore be split into chunks at those boundaries, and each worker encodes only uncached chunks.
"""

from __future__ import annotations

import gc
import itertools
import json
import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from lapsewise.llm.arrays import hash_strings

MEMO_BYTES, MEMO_SLOTS = 96 << 20, 1 << 23
CHUNKS_PER_CALL = 6_000

# Split pattern used by word-level vocabularies. It drops all whitespace.
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalisation steps that preserve word-start boundaries.
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def broadcast_tokenizer[T](
    spark: SparkSession, definition: str, build: Callable[[str], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer definition and return a getter that lazily calls ``build`` on it in each worker.

    Python workers reuse broadcast values across tasks, so the built tokenizer is cached in the broadcast value.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_tokenizer() -> T:
        if "built" not in broadcast.value:
            # The worker may still hold a tokenizer from an earlier stage, so free that memory first.
            gc.collect()
            broadcast.value["built"] = build(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_tokenizer


def flatten_steps(part: dict | None) -> list[dict]:
    """Flatten a normaliser or pre-tokenizer definition into a list of steps."""
    if part is None:
        return []
    if part["type"] != "Sequence":
        return [part]
    return [
        step
        for child in part.get("normalizers", part.get("pretokenizers"))
        for step in flatten_steps(child)
    ]


class ChunkedEncoder:
    """Encodes texts using a size-bounded chunk cache. Cache contents affect speed but never the output ids.

    Each chunk hashes to a slot pointing to the last chunk stored there; hits are verified by comparing bytes.
    If splitting is not known to be safe for the tokenizer, each text is treated as a single chunk.
    """

    def __init__(
        self, definition: str, encode_chunks: Callable[[list[str]], pa.ListArray]
    ) -> None:
        spec = json.loads(definition)
        self._may_cut = _may_cut(spec)
        self._marks = set(string.punctuation).difference(
            *(token["content"] for token in spec["added_tokens"])
        )
        self._encode_chunks = encode_chunks
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. ``texts`` must not contain nulls."""
        chunks, text_offsets = (
            _split_into_chunks(texts, self._marks)
            if self._may_cut
            else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = chunks.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _recall(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        slots = hash_strings(chunks) % len(self._places)
        cache_indices = self._places[slots]
        is_miss = pc.not_equal(self._chunks.take(cache_indices), chunks).to_numpy(
            zero_copy_only=False
        )
        misses = chunks.filter(is_miss)
        batches = itertools.batched(
            misses.to_numpy(zero_copy_only=False), CHUNKS_PER_CALL
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(self._encode_chunks(list(batch)) for batch in batches)]
        )
        cache_indices[is_miss] = np.arange(len(misses)) + len(self._chunks)
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._places[slots] = cache_indices
        # Arrow's memory pool would otherwise retain the pages of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        """Reset the cache so that every slot points to the empty chunk."""
        self._places = np.zeros(MEMO_SLOTS, np.int32)
        self._chunks, self._ids = pa.array([""]), pa.array([[]], pa.list_(pa.int32()))


def _may_cut(spec: dict) -> bool:
    normalizers = flatten_steps(spec["normalizer"])
    pre_tokenizers = flatten_steps(spec["pre_tokenizer"])
    for token in spec["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
        ):
            return False
    match pre_tokenizers:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return not normalizers
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": pattern,
            },
            {"type": "ByteLevel"},
        ]:
            return pattern == {"Regex": WORD_SPLIT_PATTERN} and all(
                step in LOCAL_NORMALIZERS for step in normalizers
            )
    return False


def _split_into_chunks(
    texts: pa.Array, punctuation: set[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning the chunks and the offset of each text's first chunk.

    A chunk starts at a space known to be followed by non-whitespace, or at ``punctuation`` that follows a letter.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]

    starts_word = np.arange(256) > 0x20
    starts_word[list(SPACE_LEAD_BYTES)] = False
    is_split = np.zeros(len(raw) + 1, bool)
    spaces = np.flatnonzero(raw[:-1] == 0x20)
    is_split[spaces] = starts_word[raw[spaces + 1]]
    is_letter = (raw | 0x20) - np.uint8(ord("a")) < 26
    word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (raw[1:] != 0x20)) + 1
    is_split[word_ends] = np.isin(raw[word_ends], list(map(ord, punctuation)))
    is_split[bounds[bounds > 0] - 1] = False
    is_split[bounds] = True
    split_points = np.flatnonzero(is_split)
    chunks = pa.Array.from_buffers(
        pa.large_string(),
        len(split_points) - 1,
        [None, pa.py_buffer(split_points), pa.py_buffer(raw)],
    )
    return chunks, np.searchsorted(split_points, bounds)
