"""DuckDB reference queries for the encoding jobs with default settings."""

from earshot.plans.common_sql import ALL_SPLITS, HAS_IDS

_INDEXED_SPLITS = f"""(
    SELECT *,
        CAST(dense_rank() OVER (ORDER BY user_id) AS INTEGER) AS user_idx,
        CAST(dense_rank() OVER (ORDER BY recording_msid) AS INTEGER) AS track_idx
    FROM {ALL_SPLITS} WHERE {HAS_IDS}
)"""

ENCODED_SPLITS = f"""
SELECT split, user_id, recording_msid, frequency, track_idx AS recording_msid_numeric
FROM {_INDEXED_SPLITS}
"""

RATING_TRIPLES = f"""
SELECT user_id, track_idx AS recording_msid_numeric, frequency
FROM {_INDEXED_SPLITS} WHERE split = 'train'
"""

ENCODED_LOG = """
SELECT user_id, recording_msid, listened_at,
    CASE WHEN recording_msid IS NOT NULL
        THEN CAST(dense_rank() OVER (ORDER BY recording_msid NULLS LAST) AS INTEGER)
    END AS recording_msid_numeric
FROM interactions_train
"""

DICTIONARIES = f"""
SELECT 'user' AS side, CAST(user_id AS VARCHAR) AS entity_id, user_idx AS idx FROM {_INDEXED_SPLITS}
UNION SELECT 'track', recording_msid, track_idx FROM {_INDEXED_SPLITS}
"""

INTERACTION_MATRIX = f"""
SELECT split, user_idx, track_idx, CAST(frequency AS DOUBLE) AS weight,
    CAST(max(user_idx) OVER () AS BIGINT) AS n_users,
    CAST(max(track_idx) OVER () AS BIGINT) AS n_tracks
FROM {_INDEXED_SPLITS}
"""

EXTENDED_TRACK_DICTIONARY = """
SELECT recording_msid,
    CAST(row_number() OVER (ORDER BY is_new, recording_msid) AS INTEGER) AS recording_msid_numeric,
    is_new
FROM (
    SELECT recording_msid, bool_and(delivered) AS is_new
    FROM (
        SELECT recording_msid, false AS delivered FROM interactions_train
        UNION ALL SELECT recording_msid, true FROM interactions_test
    )
    WHERE recording_msid IS NOT NULL GROUP BY ALL
)
"""
