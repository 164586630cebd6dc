"""Column expressions for popularity scores and ranking metrics.

The ranking metrics take ``hit_ranks``, the ascending 1-based ranks (up to ``k``) of the user's
held-out tracks in a recommendation list, and ``n_relevant``, the user's number of held-out tracks.
"""

from pyspark.sql import Column
from pyspark.sql.functions import least, lit, log2, sequence, size, transform, when

from earshot.functions.vectors import total


def damped_mean(value_sum: Column, count: Column, beta: Column | float) -> Column:
    """Return ``value_sum / (count + beta)``, which shrinks the mean towards 0 for small counts."""
    return value_sum.cast("double") / (count + beta)


def precision(hit_ranks: Column, k: Column) -> Column:
    """Compute precision@k. The denominator is ``k`` even if the list is shorter."""
    return size(hit_ranks) / k


def average_precision(hit_ranks: Column, n_relevant: Column, k: Column) -> Column:
    """Compute AP@k: the sum of the precision at each hit, divided by ``min(n_relevant, k)``."""
    precisions = transform(hit_ranks, lambda rank, i: (i + 1) / rank)
    return total(precisions) / least(n_relevant, k)


def ndcg(hit_ranks: Column, n_relevant: Column, k: Column) -> Column:
    """Compute NDCG@k: the discounted cumulative gain divided by that of an ideal ranking."""
    ideal_ranks = sequence(lit(1), least(n_relevant, k))
    normalised_gain = _discounted_gain(hit_ranks) / _discounted_gain(ideal_ranks)
    return when(size(hit_ranks) > 0, normalised_gain).otherwise(0.0)


def _discounted_gain(ranks: Column) -> Column:
    return total(transform(ranks, lambda rank: 1 / log2(rank + 1)))
