"""Deterministic pseudorandom values derived from a row's key rather than its position."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    lit,
    md5,
    sequence,
    shiftrightunsigned,
    substring,
    transform,
    xxhash64,
)


def keyed_uniform(seed: int, salt: str, *keys: str) -> Column:
    """Hash the seed, salt and key columns to a uniform value in [0, 1).

    The value is independent of row order, file layout and task retries, and is reproducible in any
    system with MD5. Different salts give independent values, so a sample can be subsampled.
    """
    hash_input = concat_ws(
        "|", lit(f"{seed}|{salt}"), *(col(k).cast("string") for k in keys)
    )
    return conv(substring(md5(hash_input), 1, 8), 16, 10).cast("bigint") / float(2**32)


def fast_uniform(seed: int, *keys: Column | str) -> Column:
    """Like ``keyed_uniform`` but much faster, for values that no other system has to reproduce."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def random_vector(seed: int, length: int, width: float, *keys: Column | str) -> Column:
    """Hash the seed and keys to a vector of uniform values in [-width / 2, width / 2)."""
    positions = sequence(lit(1), lit(length))
    return transform(positions, lambda i: (fast_uniform(seed, *keys, i) - 0.5) * width)
