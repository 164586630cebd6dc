"""Double-precision arithmetic on array columns. Sums are evaluated from left to right."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, sqrt, zip_with

# Dot products up to this length are unrolled. Spark generates code for the unrolled expression,
# which makes it about twenty times faster than a loop over the array.
MAX_UNROLLED_LENGTH = 128


def integer_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal. Unlike ``lit``, this takes one JVM call regardless of length."""
    return expr(f"array({', '.join(f'{value:d}L' for value in values)})")


def total(values: Column) -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two vector columns of the given length."""
    if not 0 < length <= MAX_UNROLLED_LENGTH:
        return total(zip_with(left, right, lambda x, y: x.cast("double") * y))
    return expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length))
    )


def norm(vector: str, length: int) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return sqrt(dot(vector, vector, length))
