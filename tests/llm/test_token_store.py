"""Test writing and reading token IDs in the Parquet token store."""

import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lapsewise.llm.chunks import resolve_tokenizer_path
from lapsewise.llm.queries import BYTE_VOCABULARY
from lapsewise.llm.token_store import FileLayout, TokenStore
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

EOS_TOKEN_ID = 50256
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a   b \n c<|endoftext|> d  ",
    *(" ".join(generate_words(i, 100)) for i in range(150)),
    "long " * 50_000,
]
ORDERED_ROWS = [
    (None, "no id"),
    (-5, "first"),
    (-5, "first"),
    (-5, "second"),
    *enumerate(TEXTS),
]


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for _, text in ORDERED_ROWS
    ]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def layout(request):
    return FileLayout(request.param, n_files=3, row_group_tokens=4_000, page_rows=4)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, layout):
    store_path = str(tmp_path_factory.mktemp("tokens"))
    TokenStore.write(
        documents(spark, reversed(ORDERED_ROWS)),
        store_path,
        resolve_tokenizer_path(BYTE_VOCABULARY),
        EOS_TOKEN_ID,
        layout,
    )
    return TokenStore.open(spark, store_path)


def test_documents_round_trip_with_stream_offsets(store, ids):
    offsets = itertools.accumulate(map(len, ids), initial=0)
    assert_rows_equal(
        store.documents(),
        [
            (row[0], offset, len(doc_tokens), doc_tokens)
            for row, offset, doc_tokens in zip(ORDERED_ROWS, offsets, ids)
        ],
    )


def test_files_are_ordered_and_match_requested_layout(store, layout, ids):
    files = [
        pq.ParquetFile(path)
        for path in sorted(
            Path(store.folder.removeprefix("file:")).glob("tokens/*.parquet")
        )
    ]
    assert len(files) == 3
    assert [
        doc_tokens for file in files for doc_tokens in file.read()["ids"].to_pylist()
    ] == ids
    for file in files:
        assert file.num_row_groups > 1
        doc_id_column, _, _, tokens_column, _ = map(
            file.metadata.row_group(0).column, range(5)
        )
        assert {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
            layout.encoding
        ] in tokens_column.encodings
        assert "DELTA_BINARY_PACKED" in doc_id_column.encodings
        assert doc_id_column.has_column_index and tokens_column.has_offset_index


def test_token_range_can_span_documents_and_files(store, ids):
    stream = list(itertools.chain(*ids))
    for start, stop in (
        (1_000, 1_005),
        (7, 30_000),
        (len(stream) - 2, len(stream) + 9),
        (50, 50),
    ):
        segments = sorted(
            store.stretch(start, stop).collect(), key=lambda segment: segment.start
        )
        assert [token for segment in segments for token in segment.ids] == stream[
            start:stop
        ]


def test_reading_counts_prunes_ids_column_and_pushes_down_filter(store):
    plan = get_physical_plan(
        store.documents().filter("doc_id = 20").select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,20)" in plan and "ids:array" not in plan


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = TokenStore.write(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        EOS_TOKEN_ID,
    )
    assert store.documents().count() == store.stretch(0, 10).count() == 0
