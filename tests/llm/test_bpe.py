"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsewise.llm import bpe, chunks
from lapsewise.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "'s",
    "'LL",
    "a",
    "Σ",
    "\u0301",
    "12",
    "!?",
    "<|endoftext|>",
    "<|",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(st.characters(codec="utf-8"), max_size=6),
    max_size=12,
).map("".join)


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def both(request):
    tokenizer_json = Path(chunks.resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return bpe.Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_tokenizers_match(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    ids = vocabulary.encode(pa.array(["before", *texts], pa.string())[1:])
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == [
        reference.decode(text_ids, skip_special_tokens=False)
        for text_ids in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    assert_tokenizers_match(both, texts)


def test_words_around_length_limit_match_reference_tokenizer(both):
    long_word = "".join(generate_words(1, 20_000))
    assert_tokenizers_match(
        both,
        [
            text[:n]
            for text in (long_word, "a" * 100_000, "漢" * 999)
            for n in (63, 64, 65, 66, 100_000)
        ],
    )


def test_cache_eviction_and_slot_collisions_do_not_change_ids(both, monkeypatch):
    monkeypatch.setattr(chunks, "MEMO_BYTES", 600)
    monkeypatch.setattr(chunks, "MEMO_SLOTS", 8)
    monkeypatch.setattr(chunks, "CHUNKS_PER_CALL", 7)
    for seed in range(6):
        assert_tokenizers_match(both, [" ".join(generate_words(seed, 20, n_kinds=60))])


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    a, b, ab, aa = range(4)
    merges = bpe.MergeTable(np.array([(a, b, ab), (a, a, aa)]))
    tokens, counts = merges.apply(
        np.array([a, a, b, a, a, a, b], np.int32), np.array([3, 3, 1])
    )
    assert (tokens.tolist(), counts.tolist()) == ([a, ab, aa, a, b], [2, 2, 1])


def test_byte_level_round_trip_is_lossless(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(2, 500_000))]),
        (None, "no id"),
        (3, "one"),
    ]
    path = chunks.resolve_tokenizer_path(BYTE_VOCABULARY)
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), path), path)
    assert_rows_equal(decoded_df, [(doc_id, text or "") for doc_id, text in rows])
    assert bpe.encode_and_decode(documents(spark, []), path).count() == 0


def test_decode_skips_null_and_unknown_ids(both):
    vocabulary, reference = both
    decoded = vocabulary.decode(
        pa.array([None, [], [None, 158, -7, 999_999, 64]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == ["", "", reference.decode([158, 64])]


def test_rejects_unsupported_vocabulary(spark, tmp_path):
    spec = json.loads(
        Path(chunks.resolve_tokenizer_path(BYTE_VOCABULARY)).read_text(encoding="utf-8")
    )
    (tmp_path / "words.json").write_text(
        json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), str(tmp_path / "words.json"))
