"""Byte-pair encoding and decoding with contiguous rank arrays.

Each word is stored as a row of tokens and a parallel row of merge ranks, one per adjacent token pair. A merge
step finds the minimum rank, merges that pair and recomputes the two neighbouring ranks. Words with the same
number of tokens are batched into one matrix so that the step is vectorised.

Vocabularies are byte-level BPE files from the ``tokenizers`` library. Its normaliser and pre-tokenizer
are reused so that Unicode handling is identical. No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
import re
import weakref
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsewise.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from lapsewise.llm.chunks import ChunkedEncoder, broadcast_tokenizer, flatten_steps
from lapsewise.llm.corpus import select_texts

# Scanning for the minimum rank is quadratic in word length, so longer words use a heap instead.
SHORT_WORD_BYTES = 64
NO_MERGE = np.iinfo(np.int32).max


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, matching ``tokenizers`` output without adding special tokens.

    Null or empty texts produce no ids, and texts and words are never truncated. Rank ties are broken by merging
    the leftmost pair first. Duplicate rows and null ids pass through, other columns are ignored regardless of
    name, and empty input returns no rows.
    """
    return _map_with_vocabulary(
        select_texts(docs),
        tokenizer_path,
        "ids array<int>",
        lambda bpe, texts: {"ids": bpe.encode(texts)},
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``decoded`` text per row, skipping null or unknown ``ids`` and keeping special tokens."""
    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return _map_with_vocabulary(
        ids_df,
        tokenizer_path,
        "decoded string",
        lambda bpe, ids: {"decoded": bpe.decode(ids)},
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single pass, returning ``doc_id``, ``ids`` and ``decoded``."""

    def round_trip(bpe: Vocabulary, texts: pa.Array) -> dict[str, pa.Array]:
        ids = bpe.encode(texts)
        return {"ids": ids, "decoded": bpe.decode(ids)}

    return _map_with_vocabulary(
        select_texts(docs), tokenizer_path, "ids array<int>, decoded string", round_trip
    )


def _map_with_vocabulary(
    df: DataFrame,
    tokenizer_path: str,
    schema: str,
    convert: Callable[[Vocabulary, pa.Array], dict[str, pa.Array]],
) -> DataFrame:
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    input_col = df.columns[1]
    _validate_tokenizer_spec(json.loads(definition))
    get_vocabulary = broadcast_tokenizer(df.sparkSession, definition, Vocabulary)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_col):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **convert(get_vocabulary(), batch[input_col]),
                }
            )

    return df.mapInArrow(convert_batches, f"doc_id long, {schema}")


class MergeTable:
    """Applies a vocabulary's ranked BPE merges to words represented as single-byte token ids."""

    def __init__(self, merges: np.ndarray) -> None:
        """Index ``merges``, which holds one (left id, right id, merged id) row per rank."""
        self._merged = merges[:, 2].astype(np.int32)
        self._rank_of = {
            pair: rank
            for rank, pair in enumerate(_pair_key(merges[:, 0], merges[:, 1]).tolist())
        }
        pairs = sorted(self._rank_of)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._ranks = np.array([*map(self._rank_of.get, pairs), NO_MERGE], np.int32)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to a flat array of words, returning the flat token array and the token count per word."""
        starts = lengths_to_offsets(lengths)[:-1]
        tokens = symbols.copy()
        counts = lengths.copy()
        for word in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            merged = self._merge_long(
                symbols[starts[word] : starts[word] + lengths[word]].tolist()
            )
            tokens[starts[word] : starts[word] + len(merged)], counts[word] = (
                merged,
                len(merged),
            )

        max_width = min(SHORT_WORD_BYTES, lengths.max(initial=0))
        words = np.empty(0, int)
        parts = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_parts = symbols[starts[new_words, None] + np.arange(width)]
            new_ranks = np.full_like(new_parts, NO_MERGE)
            new_ranks[:, :-1] = self._rank(new_parts[:, :-1], new_parts[:, 1:])
            words = np.append(words, new_words)
            parts = np.vstack([parts, new_parts])
            ranks = np.vstack([ranks, new_ranks])

            merge_idx = ranks.argmin(axis=1)
            done = ranks[np.arange(len(words)), merge_idx] == NO_MERGE
            (
                tokens[starts[words[done], None] + np.arange(width)],
                counts[words[done]],
            ) = (parts[done], width)
            words = words[~done]
            parts, ranks = self._delete_boundaries(
                parts[~done], ranks[~done], merge_idx[~done]
            )
        return tokens[concat_ranges(starts, counts)], counts

    def _delete_boundaries(
        self, parts: np.ndarray, ranks: np.ndarray, merge_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the token at ``merge_idx`` with the next in each row. ``ranks[i]`` is the rank of pair (i, i + 1)."""
        rows = np.arange(len(parts))
        width = parts.shape[1] - 1
        parts[rows, merge_idx + 1] = self._merged[ranks[rows, merge_idx]]
        keep_mask = np.arange(width + 1) != merge_idx[:, None]
        parts = parts[keep_mask].reshape(len(rows), width)
        ranks = ranks[keep_mask].reshape(len(rows), width)
        for boundary in (merge_idx - 1, merge_idx):
            in_bounds = (boundary >= 0) & (boundary < width - 1)
            row, left = rows[in_bounds], boundary[in_bounds]
            ranks[row, left] = self._rank(parts[row, left], parts[row, left + 1])
        return parts, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _pair_key(left.astype(np.int64), right)
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_MERGE)

    def _merge_long(self, parts: list[int | None]) -> list[int]:
        end = len(parts)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))

        def get_pair_rank(i: int) -> int:
            if i < 0 or parts[i] is None or next_idx[i] == end:
                return NO_MERGE
            return self._rank_of.get(_pair_key(parts[i], parts[next_idx[i]]), NO_MERGE)

        heap = sorted((get_pair_rank(i), i) for i in range(end))
        while heap[0][0] != NO_MERGE:
            rank, i = heapq.heappop(heap)
            if rank == get_pair_rank(i):
                parts[i], parts[next_idx[i]] = int(self._merged[rank]), None
                next_idx[i] = next_idx[next_idx[i]]
                prev_idx[next_idx[i]] = i
                for neighbour in (prev_idx[i], i):
                    heapq.heappush(heap, (get_pair_rank(neighbour), neighbour))
        return [part for part in parts if part is not None]


class Vocabulary:
    """Encodes Arrow string arrays to lists of token ids and decodes them back to text."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        token_to_id = spec["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            np.array(
                [
                    (token_to_id[a], token_to_id[b], token_to_id[a + b])
                    for a, b in pairs
                ],
                np.int64,
            ).reshape(-1, 3)
        )
        self._inner_ids = _build_byte_id_table(token_to_id, "")
        self._final_ids = _build_byte_id_table(
            token_to_id, model["end_of_word_suffix"] or ""
        )

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        preprocessor = Tokenizer.from_str(
            json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        # Use a weak proxy to avoid a reference cycle, so the chunk cache is freed as soon as its stage ends.
        self._chunked = ChunkedEncoder(
            definition, partial(Vocabulary._encode_chunks, weakref.proxy(self))
        )

        # Without a decoder, the library outputs the raw vocabulary tokens separated by spaces.
        self._separator = b"" if spec["decoder"] else b" "
        char_to_byte = (
            {char: byte for byte, char in enumerate(_byte_alphabet())}
            if spec["decoder"]
            else {}
        )
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if all(char in char_to_byte for char in token)
                else token.encode()
            )
            for token, token_id in (token_to_id | self._added).items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        return self._chunked.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Invalid UTF-8 bytes become the replacement character."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = self._spellings.take(np.minimum(flat_ids, len(self._spellings) - 1))
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        n_known = _segment_sums(
            tokens.is_valid().to_numpy(zero_copy_only=False), lengths
        )
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), n_known), self._separator
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        words, added_token_ids, n_words = [], {}, []
        for chunk in chunks:
            n_before = len(words)
            for piece in self._added_pattern.split(chunk):
                if piece in self._added:
                    # Use a single-byte word as a placeholder for the added token.
                    added_token_ids[len(words)] = self._added[piece]
                    words.append("!")
                elif piece:
                    words += [word for word, _ in self._split(self._normalize(piece))]
            n_words.append(len(words) - n_before)

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        ends = np.cumsum(lengths) - 1
        symbols = self._inner_ids[chars]
        symbols[ends] = self._final_ids[chars[ends]]
        symbols[ends[list(added_token_ids)]] = list(added_token_ids.values())
        tokens, counts = self._merges.apply(symbols, lengths)
        return to_list_array(tokens, _segment_sums(counts, np.array(n_words)))


def _pair_key[T: (int, np.ndarray)](left: T, right: T) -> T:
    return left << 32 | right


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, else the next unused code point from U+0100."""
    unused_chars = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(unused_chars)
        for byte in range(256)
    ]


def _build_byte_id_table(token_to_id: dict[str, int], suffix: str) -> np.ndarray:
    return np.array(
        [token_to_id.get(chr(code) + suffix, -1) for code in range(0x200)], np.int32
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    is_supported = (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and any(
            step["type"] == "ByteLevel" for step in flatten_steps(spec["pre_tokenizer"])
        )
        and all(
            char + suffix in model["vocab"]
            for char in _byte_alphabet()
            for suffix in suffixes
        )
        and (spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel")
        and not any(
            t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE vocabularies, whose added tokens match literally, are supported."
        )
