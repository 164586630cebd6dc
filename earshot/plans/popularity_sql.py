"""DuckDB SQL reference queries for the popularity jobs with default settings."""

from earshot.plans.common_sql import (
    BETAS,
    MEAN_METRICS,
    list_metrics,
    play_counts,
    popularity_ranking,
    supported_listens,
)


def _chart_metrics(ranking: str, heldout: str) -> str:
    entries = f"""(
    SELECT * FROM {ranking}, (SELECT DISTINCT user_id FROM {heldout}) WHERE rank <= 100
)"""
    return list_metrics(entries, heldout, "beta")


_RANKING = popularity_ranking("playcounts_train")
_RANKINGS = popularity_ranking("playcounts_train", BETAS)

DAMPED_POPULARITY = f"""
SELECT recording_msid, plays, listeners, score AS avg_frequency FROM {_RANKING}
"""

TOP_TRACKS = f"""
SELECT rank, recording_msid, score AS avg_frequency FROM {_RANKING} WHERE rank <= 100
"""

POPULAR_LISTS = f"""
SELECT user_id, (
    SELECT coalesce(list(recording_msid ORDER BY rank), []) FROM {_RANKING} WHERE rank <= 100
) AS predictions
FROM (SELECT user_id FROM playcounts_val UNION SELECT user_id FROM playcounts_test)
"""

POPULAR_UNHEARD_LISTS = f"""
SELECT user_id, CAST(row_number() OVER by_user AS INTEGER) AS rank, recording_msid, score
FROM (SELECT * EXCLUDE (rank) FROM (SELECT DISTINCT user_id FROM playcounts_train), {_RANKING})
ANTI JOIN playcounts_train USING (user_id, recording_msid)
WINDOW by_user AS (PARTITION BY user_id ORDER BY score DESC, recording_msid)
QUALIFY rank <= 100
"""

POPULARITY_METRICS = f"SELECT 10 AS beta, {MEAN_METRICS} FROM {_chart_metrics(_RANKING, 'playcounts_val')}"

METRICS_BY_DAMPING = f"""
SELECT beta, {MEAN_METRICS}
FROM {BETAS} LEFT JOIN {_chart_metrics(_RANKINGS, "playcounts_val")} USING (beta) GROUP BY beta
"""

BEST_DAMPING = f"""
SELECT * FROM ({METRICS_BY_DAMPING}) ORDER BY round(map_at_k, 12) DESC, beta LIMIT 1
"""

BEST_POPULARITY_ON_TEST = f"""
SELECT beta, val_map_at_k, {MEAN_METRICS}
FROM (SELECT beta, map_at_k AS val_map_at_k FROM ({BEST_DAMPING}))
LEFT JOIN {_chart_metrics(_RANKINGS, "playcounts_test")} USING (beta) GROUP BY beta, val_map_at_k
"""

_LOG_RANKING = popularity_ranking(play_counts(supported_listens("interactions_train")))

RAW_LOG_POPULARITY_METRICS = f"""
SELECT {MEAN_METRICS} FROM {_chart_metrics(_LOG_RANKING, "interactions_test")}
"""

SMALL_LOG_AGREEMENT = f"""
SELECT beta, count(shift) AS shared_tracks, avg(shift) AS mean_rank_shift
FROM {BETAS} LEFT JOIN (
    SELECT beta, abs(whole.rank - small.rank) AS shift
    FROM {popularity_ranking(play_counts("interactions_train"), BETAS)} AS whole
    JOIN {popularity_ranking(play_counts("interactions_train_small"), BETAS)} AS small
        USING (beta, recording_msid)
    WHERE greatest(whole.rank, small.rank) <= 100
) USING (beta)
GROUP BY beta
"""
