"""DuckDB SQL reference queries for the exact profiling jobs with default settings."""

from earshot.plans.common_sql import ALL_SPLITS, HAS_IDS, play_counts, supported_listens

_DISTINCT_IDS = (
    "count(DISTINCT user_id) AS num_users, count(DISTINCT recording_msid) AS num_tracks"
)
_PLAYS = "CAST(coalesce(sum(frequency), 0) AS BIGINT)"
_SPLIT_NAMES = ("train", "val", "test")

DATASET_SHAPES = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, {_DISTINCT_IDS}, count(*) AS num_interactions FROM {listens}"
    for name, listens in {
        "all": "interactions_train",
        "small": "interactions_train_small",
        "test": "interactions_test",
        "all_filtered": supported_listens("interactions_train"),
        "small_filtered": supported_listens("interactions_train_small"),
    }.items()
)

RETAINED_BY_THRESHOLD = f"""
WITH levels AS (SELECT unnest([1, 3, 6, 10, 20]) AS level),
grid AS (SELECT a.level AS min_users, b.level AS min_tracks FROM levels AS a, levels AS b),
pairs AS (
    SELECT *, count(*) OVER (PARTITION BY recording_msid) AS listeners,
        count(*) OVER (PARTITION BY user_id) AS heard
    FROM {play_counts("interactions_train")}
)
SELECT min_users, min_tracks, {_DISTINCT_IDS}, {_PLAYS} AS num_interactions
FROM grid LEFT JOIN pairs ON listeners >= min_users AND heard >= min_tracks
GROUP BY min_users, min_tracks
"""

STACKED_SPLITS = f"SELECT * FROM {ALL_SPLITS}"

SPLIT_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS split, count(*) AS num_rows FROM playcounts_{name}"
    for name in _SPLIT_NAMES
)

TRAIN_USERS = "SELECT DISTINCT user_id FROM playcounts_train"

TRACKS_PER_USER = """
SELECT user_id, count(DISTINCT recording_msid) AS num_tracks FROM playcounts_train GROUP BY ALL
"""

SPLIT_AUDIT = " UNION ALL ".join(f"""
SELECT '{name}' AS split, count(*) AS num_rows, {_PLAYS} AS num_plays, {_DISTINCT_IDS},
    count(*) FILTER (recording_msid IS NULL) AS null_track_rows, count(in_train) AS pairs_in_train
FROM playcounts_{name}
LEFT JOIN (SELECT user_id, recording_msid, true AS in_train FROM playcounts_train)
    USING (user_id, recording_msid)
""" for name in _SPLIT_NAMES)

SPLIT_BALANCE = """
SELECT *, train_count + val_count AS total_count
FROM (SELECT user_id, count(*) AS train_count FROM playcounts_train GROUP BY ALL)
JOIN (SELECT user_id, count(*) AS val_count FROM playcounts_val GROUP BY ALL) USING (user_id)
"""

MOST_ACTIVE_USERS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_count DESC, user_id) AS INTEGER) AS rank, *
FROM ({SPLIT_BALANCE}) QUALIFY rank <= 20
"""

COLD_START_REPORT = f"""
WITH heldout AS (
    SELECT *, user_id IN (SELECT user_id FROM playcounts_train) AS user_known,
        recording_msid IN (SELECT recording_msid FROM playcounts_train) AS track_known
    FROM {ALL_SPLITS} WHERE {HAS_IDS}
),
wanted AS (
    SELECT * FROM (VALUES ('val'), ('test')) AS s(split),
        (VALUES (true), (false)) AS u(user_known), (VALUES (true), (false)) AS t(track_known)
)
SELECT split, user_known, track_known,
    count(user_id) AS num_pairs, {_PLAYS} AS num_plays, {_DISTINCT_IDS}
FROM wanted LEFT JOIN heldout USING (split, user_known, track_known)
GROUP BY split, user_known, track_known
"""

ACTIVITY_QUANTILES = f"""
WITH pairs AS {play_counts("interactions_train")},
measures AS (
    SELECT 'tracks_per_user' AS measure, count(*) AS n, list(value ORDER BY value) AS sorted
    FROM (SELECT count(*) AS value FROM pairs GROUP BY user_id)
    UNION ALL SELECT 'users_per_track', count(*), list(value ORDER BY value)
    FROM (SELECT count(*) AS value FROM pairs GROUP BY recording_msid)
    UNION ALL SELECT 'plays_per_pair', count(*), list(frequency ORDER BY frequency) FROM pairs
)
SELECT measure, percentile, n, sorted[(n * percentile + 99) // 100] AS approx_value
FROM measures, (SELECT unnest([10, 25, 50, 75, 90, 99]) AS percentile)
"""
