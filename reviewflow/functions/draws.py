"""Deterministic pseudo-random values derived from a row's key.

``rand``, ``randomSplit`` and ``sampleBy`` depend on partitioning and row order, so task retries or
a new file layout can change their results. A seeded hash of the key is stable under both.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42

_MANTISSA_BITS = 53


def uniform_draw(key_columns: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Hash the key to a uniform value in [0, 1). Different salts give independent values."""
    key_hash = xxhash64(lit(seed), lit(salt), *key_columns)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)
