"""Damped popularity model that scores each track as plays / (listeners + beta)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from earshot.columns import FREQUENCY, RANK, RECOMMENDATIONS, SCORE, TRACK, USER
from earshot.defaults import BETA, K
from earshot.functions.scores import damped_mean
from earshot.operators.counts import restrict_to_users
from earshot.operators.ranking import (
    number_rows,
    number_rows_per_group,
    top_k_rows,
    top_k_per_group,
)
from earshot.operators.skew import join_lookup
from earshot.sources.scratch import materialize

# Search the top k + RANKING_HEAD_MARGIN for unheard tracks first, which covers nearly all users.
RANKING_HEAD_MARGIN = 2_000


def track_totals(counts: DataFrame) -> DataFrame:
    """Aggregate play counts into total ``plays`` and ``listeners`` per track."""
    aggregates = [F.sum(FREQUENCY).alias("plays"), count("*").alias("listeners")]
    return counts.groupBy(TRACK).agg(*aggregates)


def with_score(totals: DataFrame, beta: float = BETA) -> DataFrame:
    """Add the ``score`` column. Damping keeps tracks with one heavy listener from dominating."""
    _check_damping([beta])
    return totals.withColumn(SCORE, damped_mean(col("plays"), col("listeners"), beta))


def damped_popularity(counts: DataFrame, beta: float = BETA) -> DataFrame:
    """Compute ``plays``, ``listeners`` and ``score`` per track from play counts."""
    return with_score(track_totals(counts), beta)


def top_tracks(scores: DataFrame, k: int = K) -> DataFrame:
    """Return the top ``k`` tracks by score with their ``rank``, breaking ties by ascending ID."""
    return top_k_rows(scores, SCORE, TRACK, k)


def fit_popularity_chart(
    counts: DataFrame, beta: float = BETA, k: int = K
) -> DataFrame:
    """Compute the chart (top ``k`` tracks) from play counts for a single damping value."""
    return top_tracks(damped_popularity(counts, beta), k)


def fit_popularity_charts(
    counts: DataFrame, betas: Sequence[float], k: int = K
) -> DataFrame:
    """Compute one chart per ``beta`` from a single aggregation of the play counts.

    Damping preserves the order of tracks with the same listener count, so only the top ``k``
    tracks per listener count are scored for each beta.
    """
    _check_damping(betas)
    candidates = top_k_per_group(
        track_totals(counts), ["listeners"], [desc("plays"), TRACK], k
    )
    scored = candidates.withColumn(
        "beta", explode(array_distinct(lit(list(betas))))
    ).select(
        "beta",
        TRACK,
        damped_mean(col("plays"), col("listeners"), col("beta")).alias(SCORE),
    )
    return top_k_per_group(scored, ["beta"], [desc(SCORE), TRACK], k)


def recommend_chart(chart: DataFrame, users: DataFrame) -> DataFrame:
    """Recommend the same chart to every user."""
    ranked = struct(RANK, struct(TRACK, SCORE).alias("entry"))
    entries = chart.agg(sort_array(collect_list(ranked))["entry"])
    return users.select(USER, entries.scalar().alias(RECOMMENDATIONS))


def recommend_unheard(
    scores: DataFrame,
    history: DataFrame,
    k: int = K,
    target_users: DataFrame | None = None,
) -> DataFrame:
    """Recommend the top ``k`` unheard tracks to each user in ``history``.

    ``history`` must have one row per user-track pair. Returns one row per user and rank. Only the
    head of the ranking is broadcast. Users who have heard too much of it to get ``k``
    recommendations fall back to the full ranking.

    ``target_users`` restricts the output to a set of distinct users. The filter is applied after
    aggregating to one row per user, to avoid shuffling the pairs for the join.
    """
    scores = scores.select(TRACK, SCORE)
    head = materialize(
        top_tracks(scores, k + RANKING_HEAD_MARGIN).withColumnRenamed(RANK, "place")
    )
    n_skipped = size("skipped")
    observation = Observation()
    exclusions = materialize(
        history.join(broadcast(head), TRACK, "left")
        .groupBy(USER)
        .agg(collect_list("place").alias("skipped"))
        .observe(
            observation, count_if(n_skipped > RANKING_HEAD_MARGIN).alias("n_heavy")
        )
    )
    if target_users is not None:
        exclusions = restrict_to_users(exclusions, target_users)
    positions = F.slice(array_except(sequence(lit(1), k + n_skipped), "skipped"), 1, k)
    selected = _explode_positions(
        exclusions.filter(n_skipped <= RANKING_HEAD_MARGIN).withColumn(
            "places", positions
        )
    )
    recs = selected.join(broadcast(head), "place")

    heavy_users = exclusions.filter(n_skipped > RANKING_HEAD_MARGIN).select(USER)
    if observation.get["n_heavy"] and not heavy_users.isEmpty():
        recs = recs.unionByName(_search_full_ranking(scores, history, heavy_users, k))
    return recs.select(USER, RANK, TRACK, SCORE)


def _search_full_ranking(
    scores: DataFrame, history: DataFrame, users: DataFrame, k: int
) -> DataFrame:
    """Find each user's top ``k`` unheard tracks from the rank gaps between their heard tracks."""
    ranking, _ = number_rows(scores, [desc(SCORE), TRACK], "place")
    heard = join_lookup(restrict_to_users(history, users), ranking, TRACK).select(
        USER, "place"
    )
    numbered = number_rows_per_group(materialize(heard), [USER], ["place"], "n_heard")

    # Gaps and islands: a run of consecutive heard positions has the same number of unheard tracks
    # above it. Only runs where that number is below k affect the result, so at most k per user.
    runs = (
        numbered.groupBy(USER, (col("place") - col("n_heard")).alias("unheard_above"))
        .agg(F.max("n_heard").alias("n_heard"))
        .filter(col("unheard_above") < k)
        .groupBy(USER)
        .agg(collect_list(struct("unheard_above", "n_heard")).alias("runs"))
    )

    def nth_unheard_position(n: Column) -> Column:
        preceding_runs = F.filter("runs", lambda run: run["unheard_above"] < n)
        return n + coalesce(array_max(preceding_runs["n_heard"]), lit(0))

    positions = transform(sequence(lit(1), lit(k)), nth_unheard_position)
    return join_lookup(
        _explode_positions(runs.withColumn("places", positions)), ranking, "place"
    )


def _explode_positions(users: DataFrame) -> DataFrame:
    exploded = users.select(USER, posexplode("places").alias("above", "place"))
    return exploded.select(USER, (col("above") + 1).alias(RANK), "place")


def _check_damping(betas: Sequence[float]) -> None:
    if not betas or min(betas) < 0:
        raise ValueError(f"damping needs values of 0 or more, not {list(betas)}")
