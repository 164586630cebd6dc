"""DuckDB SQL for the expected output of the streaming jobs after processing the full log."""

from earshot.plans.common_sql import (
    HAS_IDS,
    MEAN_METRICS,
    list_metrics,
    play_counts,
    popularity_ranking,
    supported_listens,
)
from earshot.plans.evaluation_sql import ENTRIES, RECOMMENDERS

_UTC_DATE = "CAST(make_timestamp(epoch_us(listened_at)) AS DATE)"

INGESTED_LISTENS = (
    f"SELECT *, {_UTC_DATE} AS listen_date FROM interactions_train WHERE {HAS_IDS}"
)

PLAY_COUNTS_WITH_LAST_TIME = f"""
SELECT user_id, recording_msid, count(*) AS frequency, max(listened_at) AS last_listened_at
FROM interactions_train WHERE {HAS_IDS} GROUP BY ALL
"""

SUPPORTED_PLAY_COUNTS = (
    f"SELECT * FROM {play_counts(supported_listens('interactions_train'))}"
)

DAILY_CARDINALITIES = f"""
SELECT {_UTC_DATE} AS listen_date,
    count(DISTINCT user_id) AS num_users,
    count(DISTINCT recording_msid) AS num_tracks,
    count(*) AS num_interactions,
    count(*) FILTER (NOT ({HAS_IDS})) AS null_id_rows
FROM interactions_train WHERE listened_at IS NOT NULL GROUP BY listen_date
"""

LIST_METRICS_ON_LOG = f"""
SELECT recommender, {MEAN_METRICS}
FROM {RECOMMENDERS}
LEFT JOIN {list_metrics(ENTRIES, "interactions_test", "recommender")} USING (recommender)
GROUP BY recommender
"""

TOP_TRACKS_FROM_LOG = f"""
SELECT rank, recording_msid, plays, listeners, score AS avg_frequency
FROM {popularity_ranking(play_counts("interactions_train"))} WHERE rank <= 100
"""
