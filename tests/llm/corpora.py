"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.runtime import create_local_df

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "key bucket size hash group to document identity kept n_words n_tokens failure_bits ids start part domain leaf "
    "epoch turn shard virtual_slot host path rule verdict score gram value kind spans content bundle count "
    "term block piece length row rows segment copy odd.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two\u00a0joined words\u2003too\x1c \x85 ",
    "naïve cafe\u0301 ΟΔΟΣ İstanbul ǅ 𝒳𝒴 😀😀 漢字 \u0301 \x00 \ufeff",
    "line\nline\n\n \n \nline\r\nline\n",
]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions in the operators."""
    df = create_local_df(spark, rows, schema).repartition(3)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def generate_words(seed: int, n_words: int, n_kinds: int = 5000) -> list[str]:
    """Generate random lower-case words from a vocabulary of size ``n_kinds``."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return [
        "w" + str(rng.randrange(n_kinds)).translate(digits_to_letters)
        for _ in range(n_words)
    ]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_words(
            rng.getrandbits(32), rng.randrange(2)
        )
    return words
