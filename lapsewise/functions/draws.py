"""Deterministic random values derived from a row's key.

``rand`` and ``randn`` depend on a row's position in its partition, so they change with the file layout
and can change on task retry. Hashing the key gives each row the same value regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise.functions.names import ColumnOrName, to_columns

DEFAULT_SEED = 42


class RandomStream(IntEnum):
    """Hash salts that keep draws with the same seed and key independent, e.g. the split and the label noise."""

    NOISE_RADIUS = 1
    NOISE_ANGLE = 2
    SPLIT = 3
    SHUFFLE = 4
    EPOCH = 5
    BOOTSTRAP = 6
    FEATURES = 7


def random_bits(key: Sequence[ColumnOrName], seed: int, stream: RandomStream) -> Column:
    """Return a uniformly distributed 64-bit hash per key."""
    return F.xxhash64(
        *to_columns(key), F.lit(seed).cast("long"), F.lit(int(stream)).cast("long")
    )


def uniform(key: Sequence[ColumnOrName], seed: int, stream: RandomStream) -> Column:
    """One uniform draw per key, strictly between 0 and 1."""
    return (F.shiftrightunsigned(random_bits(key, seed, stream), 12) + 0.5) / 2.0**52


def gaussian_noise(
    key: Sequence[ColumnOrName], std: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return one zero-mean normal sample per key, using the Box-Muller transform."""
    radius = F.sqrt(F.log(uniform(key, seed, RandomStream.NOISE_RADIUS)) * -2.0)
    return (
        radius
        * F.cos(uniform(key, seed, RandomStream.NOISE_ANGLE) * math.tau)
        * float(std)
    )
