"""Test that results are unchanged when tasks fail midway and receive their rows in a different order on retry."""

import pytest

from lapsewise.llm.chunks import resolve_tokenizer_path
from lapsewise.llm.queries import BYTE_VOCABULARY
from lapsewise.llm.shingles import shingle_sets
from lapsewise.llm.substrings import remove_repeats
from lapsewise.llm.token_store import TokenStore
from lapsewise.runtime import create_local_df, resolve_work_dir
from tests.comparing import assert_rows_equal
from tests.llm.corpora import generate_words
from tests.test_lost_tasks import inject_task_failures


def stored_tokens(docs):
    return TokenStore.write(
        docs,
        resolve_work_dir(docs.sparkSession, None),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        2,
    ).documents()


def bundled_shingles(docs):
    return shingle_sets(docs, width=5, bucket_bytes=4_000)


@pytest.mark.parametrize("operator", [stored_tokens, bundled_shingles, remove_repeats])
def test_batched_operators_are_deterministic_under_task_retries(spark, operator):
    rows = [
        (i, " ".join(generate_words(i % 7, 30) + generate_words(100 + i, 10)))
        for i in range(60)
    ]
    docs = create_local_df(spark, rows, "doc_id long, text string").coalesce(1)
    assert_rows_equal(operator(inject_task_failures(docs)), operator(docs))
