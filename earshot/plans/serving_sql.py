"""Brute-force DuckDB SQL reference queries for the saved-model jobs with default settings."""

from earshot.plans.common_sql import MEAN_METRICS, list_metrics, popularity_ranking


def _scores(model: str) -> str:
    return f"""(
    SELECT user_id, recording_msid,
        list_dot_product(CAST(u.features AS DOUBLE[]), CAST(t.features AS DOUBLE[]))
            + CAST(u.bias AS DOUBLE) + CAST(t.bias AS DOUBLE) AS score
    FROM {model}_users AS u, {model}_tracks AS t
)"""


def _ranking(scores: str) -> str:
    return f"""(
    SELECT user_id, CAST(row_number() OVER by_score AS INTEGER) AS rank, recording_msid, score
    FROM {scores}
    WINDOW by_score AS (PARTITION BY user_id ORDER BY score DESC, recording_msid)
)"""


def _unheard_metrics(model: str, scores: str) -> str:
    unheard = f"{scores} ANTI JOIN playcounts_train USING (user_id, recording_msid)"
    users_table = "playcounts_val" if model == "popularity" else "model_users"
    recommendations = f"""(
    SELECT user_id, rank, recording_msid, 1 AS one FROM {_ranking(unheard)} WHERE rank <= 100
    UNION ALL SELECT user_id, 0, NULL, 1 FROM {users_table}
)"""
    user_metrics = list_metrics(recommendations, "playcounts_val", "one")
    return f"SELECT '{model}' AS model, {MEAN_METRICS} FROM {user_metrics}"


_SCORES = _scores("model")
_POPULARITY_SCORES = f"""(
    SELECT user_id, recording_msid, score
    FROM (SELECT DISTINCT user_id FROM playcounts_val), {popularity_ranking("playcounts_train")}
)"""
_UNHEARD_SCORES = (
    f"{_SCORES} ANTI JOIN interactions_train USING (user_id, recording_msid)"
)
_ENTRIES = f"(SELECT *, 'model' AS source FROM {_ranking(_SCORES)} WHERE rank <= 100)"

FACTOR_LISTS = f"SELECT * FROM {_ranking(_SCORES)} WHERE rank <= 100"

FACTOR_UNHEARD_LISTS = f"SELECT * FROM {_ranking(_UNHEARD_SCORES)} WHERE rank <= 100"

LISTS_WITH_FALLBACK = f"""
WITH users AS (SELECT DISTINCT user_id FROM interactions_test WHERE user_id IS NOT NULL)
SELECT * FROM {_ENTRIES} SEMI JOIN users USING (user_id)
UNION ALL SELECT user_id, rank, recording_msid, score, 'popularity'
FROM (SELECT * FROM users ANTI JOIN model_users USING (user_id)),
    {popularity_ranking("playcounts_train")}
WHERE rank <= 100
"""

HELDOUT_PAIR_RANKS = f"""
SELECT user_id, recording_msid, frequency, score, CAST(rank AS BIGINT) AS catalogue_rank
FROM playcounts_val JOIN {_ranking(_SCORES)} USING (user_id, recording_msid)
"""

SAVED_MODEL_METRICS = (
    f"SELECT {MEAN_METRICS} FROM {list_metrics(_ENTRIES, 'playcounts_test', 'source')}"
)

UNHEARD_METRICS = f"""
{_unheard_metrics("popularity", _POPULARITY_SCORES)}
UNION ALL {_unheard_metrics("saved_model", _SCORES)}
"""

LIST_OVERLAP = f"""
WITH shared AS (
    SELECT user_id, abs(earlier.rank - later.rank) AS shift
    FROM {_ranking(_SCORES)} AS earlier
    JOIN {_ranking(_scores("refit"))} AS later USING (user_id, recording_msid)
    WHERE earlier.rank <= 100 AND later.rank <= 100
)
SELECT user_id,
    CASE WHEN r.bias IS NULL THEN 'old_only' WHEN m.bias IS NULL THEN 'new_only' ELSE 'both' END
        AS status,
    count(shift) AS shared_tracks, avg(shift) AS mean_rank_shift
FROM model_users AS m FULL JOIN refit_users AS r USING (user_id) LEFT JOIN shared USING (user_id)
GROUP BY ALL
"""

PRECISION_PER_USER = f"""
SELECT user_id, truth_size, hits, precision_at_k
FROM {list_metrics(_ENTRIES, "playcounts_val", "source")}
"""

MODEL_VECTORS = """
SELECT 'user' AS side, CAST(user_id AS VARCHAR) AS entity_id, features, bias FROM model_users
UNION ALL SELECT 'track', recording_msid, features, bias FROM model_tracks
"""
