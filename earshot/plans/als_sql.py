"""Brute-force DuckDB reference query for the saved ALS model's loss."""

LOSS_BY_CONFIDENCE = """
WITH users AS (SELECT user_id, CAST(features AS DOUBLE[]) AS x FROM model_users),
tracks AS (SELECT recording_msid, CAST(features AS DOUBLE[]) AS y FROM model_tracks),
cells AS (
    SELECT frequency, list_dot_product(x, y) AS dot,
        list_dot_product(x, x) + list_dot_product(y, y) AS lengths
    FROM (SELECT * FROM users, tracks) LEFT JOIN playcounts_train USING (user_id, recording_msid)
)
SELECT *, fit_loss + penalty AS total_loss
FROM (
    SELECT alpha, count(frequency) AS n_pairs,
        coalesce(sum(coalesce((1 + alpha * frequency) * (1 - dot) ** 2, dot ** 2)), 0) AS fit_loss,
        0.1e0 * coalesce(sum(lengths) FILTER (frequency IS NOT NULL), 0) AS penalty
    FROM (VALUES (1), (5), (10)) AS weights(alpha) LEFT JOIN cells ON true GROUP BY alpha
)
"""
