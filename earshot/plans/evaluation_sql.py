"""DuckDB SQL reference queries for the list evaluation jobs with default settings."""

from earshot.plans.common_sql import ALL_SPLITS, HAS_IDS, MEAN_METRICS, list_metrics

RECOMMENDERS = "(SELECT DISTINCT recommender FROM submitted_lists)"

# One row per list entry. The track ID is null if it duplicates an earlier entry in the list.
ENTRIES = """(
    SELECT recommender, user_id, CAST(rank AS INTEGER) AS rank,
        CASE WHEN rank = min(rank) OVER (PARTITION BY recommender, user_id, entry.recording_msid)
            THEN entry.recording_msid END AS recording_msid,
        entry.rating AS rating
    FROM (
        SELECT recommender, user_id,
            unnest(recommendations) AS entry, generate_subscripts(recommendations, 1) AS rank
        FROM submitted_lists
    )
)"""

_HELDOUT = f"(SELECT * FROM {ALL_SPLITS} WHERE split <> 'train' AND {HAS_IDS})"
_PER_USER_METRICS = list_metrics(ENTRIES, "playcounts_test", "recommender")
_CUTOFFS = "[1, 5, 10, 20, 50, 100]"

FLATTENED_LISTS = f"SELECT * FROM {ENTRIES} WHERE recording_msid IS NOT NULL"

RECOMMENDED_IDS = """
SELECT recommender, user_id, [entry.recording_msid FOR entry IN recommendations] AS predictions
FROM submitted_lists
"""

GROUND_TRUTH = f"""
SELECT split, user_id,
    list(recording_msid ORDER BY recording_msid) AS ground_truth, count(*) AS num_tracks
FROM {_HELDOUT} GROUP BY ALL
"""

RANKED_TRUTH = f"""
SELECT split, user_id, CAST(row_number() OVER by_plays AS INTEGER) AS rank,
    recording_msid, frequency
FROM {_HELDOUT}
WINDOW by_plays AS (PARTITION BY split, user_id ORDER BY frequency DESC, recording_msid)
"""

HIT_RANKS = f"""
SELECT recommender, user_id, truth_size, coalesce(ranks, []) AS hit_ranks
FROM {_PER_USER_METRICS} LEFT JOIN (
    SELECT recommender, user_id, list(rank ORDER BY rank) AS ranks
    FROM {ENTRIES} JOIN playcounts_test USING (user_id, recording_msid)
    WHERE rank <= 100 GROUP BY ALL
) USING (recommender, user_id)
"""

USER_RANKING_METRICS = f"SELECT * EXCLUDE (k) FROM {_PER_USER_METRICS}"

MEAN_RANKING_METRICS = f"""
WITH served AS {_PER_USER_METRICS},
everyone AS (
    SELECT recommender, user_id, coalesce(ap_at_k, 0) AS ap_at_k,
        coalesce(precision_at_k, 0) AS precision_at_k, coalesce(ndcg_at_k, 0) AS ndcg_at_k
    FROM (SELECT DISTINCT recommender, user_id FROM {RECOMMENDERS}, playcounts_test WHERE {HAS_IDS})
    LEFT JOIN served USING (recommender, user_id)
)
SELECT recommender, 'drop' AS cold, {MEAN_METRICS}
FROM {RECOMMENDERS} LEFT JOIN served USING (recommender) GROUP BY recommender
UNION ALL SELECT recommender, 'zero', {MEAN_METRICS}
FROM {RECOMMENDERS} LEFT JOIN everyone USING (recommender) GROUP BY recommender
"""

METRICS_BY_CUTOFF = f"""
SELECT recommender, k, {MEAN_METRICS}
FROM (SELECT recommender, unnest({_CUTOFFS}) AS k FROM {RECOMMENDERS})
LEFT JOIN {list_metrics(ENTRIES, "playcounts_test", "recommender", _CUTOFFS)} USING (recommender, k)
GROUP BY recommender, k
"""

METRICS_BY_USER_ACTIVITY = f"""
SELECT recommender, coalesce(CAST(10 ** floor(log10(heard)) AS BIGINT), 0) AS band, {MEAN_METRICS}
FROM {_PER_USER_METRICS}
LEFT JOIN (SELECT user_id, count(*) AS heard FROM playcounts_train GROUP BY ALL) USING (user_id)
GROUP BY recommender, band
"""

PAIRED_DIFFERENCES = f"""
WITH served AS {_PER_USER_METRICS}
SELECT recommender_a, recommender_b, count(*) AS n_users,
    count(*) FILTER (gap > 1e-12) AS wins_a, count(*) FILTER (gap < -1e-12) AS wins_b,
    avg(gap) AS mean_difference, stddev_samp(gap) / sqrt(count(*)) AS standard_error
FROM (
    SELECT a.recommender AS recommender_a, b.recommender AS recommender_b,
        a.ap_at_k - b.ap_at_k AS gap
    FROM served AS a JOIN served AS b USING (user_id) WHERE a.recommender < b.recommender
)
GROUP BY recommender_a, recommender_b
"""

LIST_COVERAGE = f"""
WITH catalogue AS (SELECT recording_msid, count(*) AS listeners FROM playcounts_train GROUP BY ALL),
filled AS (
    SELECT recommender, recording_msid, coalesce(listeners, 0) AS listeners,
        CAST(frequency IS NOT NULL AS INTEGER) AS heard
    FROM {ENTRIES}
    LEFT JOIN catalogue USING (recording_msid)
    LEFT JOIN playcounts_train USING (user_id, recording_msid)
    WHERE rank <= 100 AND recording_msid IS NOT NULL
)
SELECT recommender, count(recording_msid) AS slots, count(DISTINCT recording_msid) AS num_tracks,
    count(DISTINCT recording_msid) FILTER (listeners > 0)
        / nullif((SELECT count(*) FROM catalogue), 0) AS coverage,
    avg(listeners) AS mean_listeners, avg(heard) AS heard_share
FROM {RECOMMENDERS} LEFT JOIN filled USING (recommender) GROUP BY recommender
"""
