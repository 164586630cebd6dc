"""Evaluate recommendations against held-out tracks: MAP, precision and NDCG with binary relevance.

Evaluation has two steps. Matching produces one row per evaluated list, with ``truth_size`` and up
to ``k`` ``hit_ranks``; the metrics are then computed from that row. A user's held-out tracks stay
in separate rows throughout, which avoids a large array for users with millions of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from earshot.columns import FREQUENCY, PAIR, RANK, TRACK, USER
from earshot.defaults import K
from earshot.functions import scores
from earshot.operators.counts import has_ids
from earshot.operators.lists import filter_non_empty, recommended_ids
from earshot.operators.ranking import check_list_length, number_rows_per_group
from earshot.operators.skew import SALT_BUCKETS, find_hot_keys, with_salt_buckets
from earshot.operators.summaries import aggregate_for_groups

HIT_RANKS = "hit_ranks"
TRUTH_SIZE = "truth_size"

# Maps each per-user metric to the column name of its mean.
MEAN_METRIC_NAMES = {
    "ap_at_k": "map_at_k",
    "precision_at_k": "precision_at_k",
    "ndcg_at_k": "ndcg_at_k",
}

# Means are rounded to this many decimals so that summation order cannot affect comparisons.
COMPARISON_DECIMALS = 12


def ground_truth(heldout: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect each user's held-out tracks into a sorted array, for export to external tools."""
    tracks = sort_array(collect_set(TRACK)).alias("ground_truth")
    per_user = heldout.filter(has_ids()).groupBy(*by, USER).agg(tracks)
    return per_user.withColumn("num_tracks", F.size("ground_truth").cast("bigint"))


def ranked_truth(heldout: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank each user's held-out tracks by descending play count, breaking ties by ascending id."""
    order = [desc(FREQUENCY), TRACK]
    ranked = number_rows_per_group(heldout.filter(has_ids()), [*by, USER], order, RANK)
    return ranked.select(*by, USER, col(RANK).cast("int"), TRACK, FREQUENCY)


def match_lists(
    lists: DataFrame,
    heldout: DataFrame,
    k: int = K,
    by: Sequence[str] = (),
    judge_empty: bool = False,
) -> DataFrame:
    """Match each list against its user's held-out pairs, dropping users who lack either.

    ``by`` names additional grouping columns from either table, such as the split or the
    recommender. Null tracks and later duplicates in a list occupy a rank but never count as hits.
    Empty lists are treated as missing unless ``judge_empty`` is set.

    Similar lists compress several hundredfold, which makes Spark's size estimate unreliable, so
    the joins use sort-merge hints. Each list is shuffled as a single row, and the ranks of the
    user's held-out tracks are looked up in its array.
    """
    list_keys = [*(name for name in by if name in lists.columns), USER]
    truth_keys = [name for name in by if name not in lists.columns]
    evaluated = lists if judge_empty else filter_non_empty(lists)
    top_k = evaluated.select(*list_keys, recommended_ids(k).alias("listed"))
    truth = heldout.filter(has_ids()).select(*truth_keys, *PAIR)

    rank = array_position("listed", col(TRACK)).cast("int")
    ranked = _join_by_user(top_k, truth).withColumn(RANK, rank)
    hit = when(col(RANK) > 0, struct(*truth_keys, TRACK, RANK))
    hits = ranked.groupBy(*list_keys).agg(sort_array(collect_list(hit)).alias("hits"))
    sizes = truth.groupBy(*truth_keys, USER).agg(count("*").alias(TRUTH_SIZE))

    def is_distinct_group_hit(hit: Column, position: Column) -> Column:
        is_duplicate = hit.dropFields(RANK).eqNullSafe(
            get("hits", position - 1).dropFields(RANK)
        )
        return reduce(
            and_, (hit[name] == col(name) for name in truth_keys), ~is_duplicate
        )

    ranks = sort_array(F.filter("hits", is_distinct_group_hit)[RANK]).alias(HIT_RANKS)
    return hits.join(sizes.hint("merge"), USER).select(*by, USER, TRUTH_SIZE, ranks)


def match_chart(chart: DataFrame, heldout: DataFrame) -> DataFrame:
    """Match a top-k chart against every held-out user, without building a list per user."""
    hits = heldout.join(broadcast(chart.select(TRACK, RANK)), TRACK)
    return attach_hits(truth_sizes(heldout), hits, [USER])


def match_charts(
    charts: DataFrame, heldout: DataFrame, by: str, values: Sequence
) -> DataFrame:
    """Like ``match_chart``, with one top-k chart per value of the column ``by``."""
    hits = heldout.join(broadcast(charts.select(by, TRACK, RANK)), TRACK)
    evaluated = truth_sizes(heldout).withColumn(
        by, explode(array_distinct(lit(list(values))))
    )
    return attach_hits(evaluated, hits, [by, USER])


def truth_sizes(heldout: DataFrame) -> DataFrame:
    """Count the held-out tracks per user. Expects one row per user-track pair."""
    return heldout.filter(has_ids()).groupBy(USER).agg(count("*").alias(TRUTH_SIZE))


def attach_hits(
    evaluated: DataFrame, hits: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``hit_ranks`` to the evaluated lists, from a table with one row per hit."""
    ranks = hits.groupBy(*keys).agg(sort_array(collect_list(RANK)).alias(HIT_RANKS))
    matches = evaluated.join(ranks, list(keys), "left")
    return matches.withColumn(HIT_RANKS, coalesce(HIT_RANKS, array()))


def user_metrics(matches: DataFrame, k: int | Column = K) -> DataFrame:
    """Compute hits, AP, precision and NDCG per row. ``k`` must be the cutoff used for matching."""
    ranks = col(HIT_RANKS)
    size = col(TRUTH_SIZE)
    cutoff = lit(k)
    metric_columns = {
        "hits": F.size(ranks).cast("bigint"),
        "ap_at_k": scores.average_precision(ranks, size, cutoff),
        "precision_at_k": scores.precision(ranks, cutoff),
        "ndcg_at_k": scores.ndcg(ranks, size, cutoff),
    }
    return matches.withColumns(metric_columns).drop(HIT_RANKS)


def means() -> list[Column]:
    """Return aggregate expressions over ``user_metrics``: ``n_users`` and the unweighted means."""
    return [
        count(USER).alias("n_users"),
        *(avg(m).alias(mean) for m, mean in MEAN_METRIC_NAMES.items()),
    ]


def mean_metrics(
    matches: DataFrame, k: int | Column = K, groups: DataFrame | None = None
) -> DataFrame:
    """Compute ``n_users`` and the unweighted metric means, which are null if there are no users.

    Returns a single row, or one per distinct row of ``groups``.
    """
    per_user = user_metrics(matches, k)
    return (
        per_user.agg(*means())
        if groups is None
        else aggregate_for_groups(groups, per_user, *means())
    )


def mean_metrics_by_cutoff(
    matches: DataFrame, cutoffs: Sequence[int], groups: DataFrame
) -> DataFrame:
    """Compute ``mean_metrics`` for each cutoff ``k``, from matches built at the largest cutoff."""
    cutoff = explode(lit(sorted({check_list_length(k) for k in cutoffs})))
    ranks_at_k = F.filter(HIT_RANKS, lambda rank: rank <= col("k"))
    truncated = matches.withColumn("k", cutoff).withColumn(HIT_RANKS, ranks_at_k)
    return mean_metrics(truncated, col("k"), groups.withColumn("k", cutoff))


def count_unserved_as_zero(served_metrics: DataFrame, heldout: DataFrame) -> DataFrame:
    """Rescale the means to cover all held-out users, scoring users without a list as zero."""
    total_users = heldout.filter(has_ids()).agg(count_distinct(USER)).scalar()
    rescaled = {
        mean: try_divide(coalesce(col(mean) * col("n_users"), lit(0.0)), "_everyone")
        for mean in MEAN_METRIC_NAMES.values()
    }
    with_total = served_metrics.withColumn("_everyone", total_users)
    return with_total.withColumns({**rescaled, "n_users": col("_everyone")}).drop(
        "_everyone"
    )


def select_best_setting(
    results: DataFrame, settings: Sequence[str], metric: str = "map_at_k"
) -> DataFrame:
    """Return the tuning result with the highest metric, breaking ties by the lowest settings."""
    return results.orderBy(
        F.round(metric, COMPARISON_DECIMALS).desc(), *settings
    ).limit(1)


def _join_by_user(lists: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sort-merge join on user, salting hot users' pairs and replicating their lists per salt."""
    hot_keys = find_hot_keys(pairs, [USER])
    if hot_keys is None:
        return pairs.join(lists.hint("merge"), USER)
    salted_pairs = with_salt_buckets(pairs, hot_keys).withColumn(
        SALT_BUCKETS, pmod(F.hash(TRACK), SALT_BUCKETS)
    )
    salts = explode(sequence(lit(0), col(SALT_BUCKETS) - 1))
    replicated_lists = with_salt_buckets(lists, hot_keys).withColumn(
        SALT_BUCKETS, salts
    )
    return salted_pairs.join(replicated_lists.hint("merge"), [USER, SALT_BUCKETS])
