"""Deterministic random numbers generated by hashing the row key.

Unlike ``rand()``, the values do not depend on partitioning, row order or task retries.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.schema import KEYS

DEFAULT_SEED = 20_250_101


def derive_seed(seed: int, *salt: object) -> int:
    """Derive a separate seed for each salt, so random draws that share a job seed are independent."""
    digest = hashlib.blake2b(
        "/".join(map(str, (seed, *salt))).encode(), digest_size=7
    ).digest()
    return int.from_bytes(digest, "big")


def uniform_sql(seed: int | str, *salt: str) -> str:
    """Return SQL for a uniform value in [0, 1) that depends only on the seed, the salt and the row's keys."""
    inputs = [f"bigint({seed})", *salt, *(f"bigint({key})" for key in KEYS)]
    return f"(shiftrightunsigned(xxhash64({', '.join(inputs)}), 11) / {2**53}D)"


def uniform(seed: int, *salt: str) -> Column:
    """Return ``uniform_sql`` as a Column."""
    return F.expr(uniform_sql(seed, *salt))
