"""DuckDB SQL reference queries for the sampling jobs with default settings."""

from earshot.plans.common_sql import ALL_SPLITS, play_counts, uniform

COHORT_ROWS = f"""
SELECT * FROM {ALL_SPLITS}
WHERE split <> 'test'
    AND user_id IN (SELECT user_id FROM playcounts_train)
    AND {uniform("model", "user_id")} < 0.5e0
"""

EXACT_HALF_OF_USERS = f"""
SELECT user_id,
    count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'val') AS val_rows
FROM {ALL_SPLITS} GROUP BY user_id HAVING train_rows > 0
QUALIFY row_number() OVER (ORDER BY {uniform("model", "user_id")}, user_id)
    <= round_even(count(*) OVER () / 2, 0)
"""

RANDOM_SPLIT = f"""
SELECT *, if({uniform("split", "user_id", "recording_msid")} < 0.8e0, 'train', 'val') AS split
FROM {play_counts("interactions_train")}
"""

EXACT_FRACTION_SPLIT = f"""
SELECT user_id, recording_msid, frequency,
    if(round(place * 0.8) > round((place - 1) * 0.8), 'train', 'val') AS split
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY {uniform("split", "user_id", "recording_msid")}, recording_msid
    ) AS place
    FROM {play_counts("interactions_train")}
)
"""
