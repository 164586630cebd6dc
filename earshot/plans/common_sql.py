"""DuckDB subqueries and expressions shared by the reference queries of several jobs."""

HAS_IDS = "user_id IS NOT NULL AND recording_msid IS NOT NULL"

ALL_SPLITS = """(
    SELECT 'train' AS split, * FROM playcounts_train
    UNION ALL SELECT 'val', * FROM playcounts_val
    UNION ALL SELECT 'test', * FROM playcounts_test
)"""

BETAS = "(SELECT CAST(range AS INTEGER) AS beta FROM range(0, 100, 10))"

MEAN_METRICS = """count(user_id) AS n_users, avg(ap_at_k) AS map_at_k,
    avg(precision_at_k) AS precision_at_k, avg(ndcg_at_k) AS ndcg_at_k"""


def play_counts(log: str) -> str:
    """Build a subquery that counts plays per user and track in ``log``."""
    return f"""(
    SELECT user_id, recording_msid, count(*) AS frequency FROM {log} WHERE {HAS_IDS} GROUP BY ALL
)"""


def supported_listens(log: str) -> str:
    """Build a subquery that applies the minimum-support filter to ``log``."""
    return f"""(
    SELECT * FROM {log}
    WHERE recording_msid IN (
        SELECT recording_msid FROM {log} GROUP BY ALL HAVING count(DISTINCT user_id) >= 6
    ) AND user_id IN (
        SELECT user_id FROM {log} GROUP BY ALL HAVING count(DISTINCT recording_msid) >= 6
    )
)"""


def uniform(salt: str, *keys: str) -> str:
    """Build the SQL equivalent of ``keyed_uniform`` with the default seed."""
    digest = f"md5(concat_ws('|', '42', '{salt}', {', '.join(keys)}))"
    return f"CAST('0x' || substr({digest}, 1, 8) AS BIGINT) / 4294967296e0"


def popularity_ranking(counts: str, betas: str = "(SELECT 10 AS beta)") -> str:
    """Build a subquery that scores and ranks every track for each damping value."""
    return f"""(
    SELECT *, CAST(row_number() OVER (
        PARTITION BY beta ORDER BY score DESC, recording_msid) AS INTEGER) AS rank
    FROM (
        SELECT beta, recording_msid, CAST(sum(frequency) AS BIGINT) AS plays,
            count(*) AS listeners, CAST(sum(frequency) AS DOUBLE) / (count(*) + beta) AS score
        FROM {counts}, {betas} GROUP BY beta, recording_msid
    )
)"""


def list_metrics(
    entries: str, heldout: str, group_by: str, cutoffs: str = "[100]"
) -> str:
    """Build a subquery that computes ranking metrics per recommendation list at each cutoff ``k``.

    ``entries`` has one row per recommendation, with the ``group_by`` columns, ``user_id``, ``rank``
    and ``recording_msid``. The last is null for an entry that cannot count as a hit.
    """
    return f"""(
    WITH truth AS (SELECT DISTINCT user_id, recording_msid FROM {heldout} WHERE {HAS_IDS}),
    entries AS {entries},
    judged AS (
        SELECT *, unnest({cutoffs}) AS k
        FROM (SELECT DISTINCT {group_by}, user_id FROM entries)
        JOIN (SELECT user_id, count(*) AS truth_size FROM truth GROUP BY ALL) USING (user_id)
    ),
    hits AS (
        SELECT {group_by}, user_id, rank,
            row_number() OVER (PARTITION BY {group_by}, user_id ORDER BY rank) AS nth
        FROM entries JOIN truth USING (user_id, recording_msid)
    ),
    ideal AS (
        SELECT range AS most, sum(1 / log2(range + 1)) OVER (ORDER BY range) AS best_gain
        FROM range(1, list_max({cutoffs}) + 1)
    )
    SELECT {group_by}, k, user_id, truth_size,
        count(*) FILTER (rank <= k) AS hits,
        coalesce(sum(nth / rank) FILTER (rank <= k), 0) / most AS ap_at_k,
        count(*) FILTER (rank <= k) / k AS precision_at_k,
        coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= k), 0) / best_gain AS ndcg_at_k
    FROM judged LEFT JOIN hits USING ({group_by}, user_id) JOIN ideal ON most = least(truth_size, k)
    GROUP BY {group_by}, k, user_id, truth_size, most, best_gain
)"""
