"""DuckDB SQL reference queries for the preparation jobs with default settings."""

from earshot.plans.common_sql import HAS_IDS, play_counts, supported_listens, uniform

PREPARED_SPLITS = f"""
SELECT *, if({uniform("split", "user_id", "recording_msid")} < 0.8e0, 'train', 'val') AS split
FROM {play_counts(supported_listens("interactions_train"))}
WHERE {uniform("user", "user_id")} < 0.5e0
"""

TEST_PLAY_COUNTS = f"SELECT * FROM {play_counts('interactions_test')}"

TRAIN_PLAY_COUNTS = f"SELECT * FROM {play_counts('interactions_train')}"

LISTENS_BY_STATUS = """
WITH listens AS (
    SELECT 'all' AS dataset, * FROM interactions_train
    UNION ALL SELECT 'small', * FROM interactions_train_small
    UNION ALL SELECT 'test', * FROM interactions_test
),
found AS (
    SELECT dataset, user_id IS NULL AS no_user, recording_msid IS NULL AS no_track, count(*) AS n
    FROM listens GROUP BY ALL
),
wanted AS (
    SELECT * FROM (VALUES ('all'), ('small'), ('test')) AS datasets(dataset), (
        VALUES ('ok', false, false), ('no_user', true, false),
            ('no_track', false, true), ('no_ids', true, true)
    ) AS statuses(status, no_user, no_track)
)
SELECT dataset, status, coalesce(n, 0) AS num_rows
FROM wanted LEFT JOIN found USING (dataset, no_user, no_track)
"""

SUPPORTED_TRACKS = f"""
SELECT recording_msid, count(*) AS num_users
FROM {play_counts("interactions_train")} GROUP BY ALL HAVING num_users >= 6
"""

ACTIVE_USERS = f"""
SELECT user_id, count(*) AS num_tracks
FROM {play_counts("interactions_train")} GROUP BY ALL HAVING num_tracks >= 6
"""

SUPPORTED_LISTENS = f"SELECT * FROM {supported_listens('interactions_train')}"

# Each iteration filters the previous one's rows. The k-core is reached when no rows are removed.
K_CORE = f"""
WITH RECURSIVE steps AS (
    SELECT *, false AS settled FROM {play_counts("interactions_train")}
    UNION ALL
    SELECT user_id, recording_msid, frequency, bool_and(passes) OVER ()
    FROM (
        SELECT *, least(
            count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY recording_msid)
        ) >= 6 AS passes
        FROM steps WHERE NOT settled
    )
    QUALIFY passes
)
SELECT user_id, recording_msid, frequency FROM steps WHERE settled
"""

COUNTS_MISSING_FROM_SMALL_LOG = f"""
SELECT * FROM {play_counts("interactions_train")}
EXCEPT SELECT * FROM {play_counts("interactions_train_small")}
"""

MERGED_PLAY_COUNTS = f"""
SELECT user_id, recording_msid,
    coalesce(earlier.frequency, 0) + coalesce(delivered.frequency, 0) AS frequency,
    CASE WHEN earlier.frequency IS NULL THEN 'inserted'
        WHEN delivered.frequency IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM {play_counts("interactions_train")} AS earlier
FULL JOIN {play_counts("interactions_test")} AS delivered USING (user_id, recording_msid)
"""

SPLIT_BY_TIME = f"""
SELECT user_id, recording_msid, count(*) AS frequency, split
FROM (
    SELECT *, if(
        5 * (rank() OVER (PARTITION BY user_id ORDER BY listened_at) - 1)
            >= 4 * count(*) OVER (PARTITION BY user_id),
        'val', 'train') AS split
    FROM interactions_train WHERE {HAS_IDS} AND listened_at IS NOT NULL
)
GROUP BY ALL
"""
