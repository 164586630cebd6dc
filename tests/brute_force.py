"""Dense, in-memory reference implementations for verifying the distributed model computations."""

import math
from collections import Counter, defaultdict

import numpy as np

from tests.helpers import fetch


def play_counts(folder, split):
    sql = f"SELECT * FROM playcounts_{split} WHERE recording_msid IS NOT NULL"
    return {(user, track): plays for user, track, plays in fetch(folder, sql)}


def vectors(folder, side):
    id_col = {"users": "user_id", "tracks": "recording_msid"}[side]
    records = fetch(folder, f"SELECT {id_col}, features FROM model_{side}")
    return {entity_id: np.array(features) for entity_id, features in records}


def transpose_play_counts(play_counts):
    return {(col_id, row_id): count for (row_id, col_id), count in play_counts.items()}


def solve_als_factors(play_counts, fixed_factors, reg=0.1, alpha=1.0):
    """Minimize the ALS loss per user or track by weighted ridge regression on all fixed factors."""
    factor_matrix = np.array(list(fixed_factors.values()))
    solved_factors = {}
    for row_id in {row_id for row_id, col_id in play_counts if col_id in fixed_factors}:
        counts = np.array(
            [play_counts.get((row_id, col_id), 0) for col_id in fixed_factors]
        )
        sqrt_confidence = np.sqrt(1 + alpha * counts)
        ridge = math.sqrt(reg * np.count_nonzero(counts)) * np.eye(
            factor_matrix.shape[1]
        )
        targets = np.r_[sqrt_confidence * (counts > 0), np.zeros(len(ridge))]
        solved_factors[row_id] = np.linalg.lstsq(
            np.r_[sqrt_confidence[:, None] * factor_matrix, ridge], targets
        )[0]
    return solved_factors


def rank_all_tracks(folder):
    """Return each user's scores for all tracks in the saved model, in descending order."""
    tracks = fetch(
        folder, "SELECT recording_msid, features, bias FROM model_tracks ORDER BY 1"
    )
    track_ids, track_factors, track_biases = zip(*tracks)
    track_factors = np.array(track_factors)
    rankings = {}
    for user, user_factors, user_bias in fetch(
        folder, "SELECT user_id, features, bias FROM model_users"
    ):
        scores = (track_factors * user_factors).sum(axis=1) + user_bias + track_biases
        rankings[user] = {
            track_ids[i]: scores[i] for i in np.argsort(-scores, kind="stable")
        }
    return rankings


def group_tracks_by_user(pairs):
    tracks_by_user = defaultdict(set)
    for user, track in pairs:
        tracks_by_user[user].add(track)
    return dict(tracks_by_user)


def compute_ranking_metrics(recommendations, heldout, k=100):
    """Return the user count, MAP, precision and NDCG for held-out users with recommendations."""
    user_metrics = []
    for user, ground_truth in group_tracks_by_user(heldout).items():
        if user in recommendations:
            hit_ranks = [
                r
                for r, track in zip(range(1, k + 1), recommendations[user])
                if track in ground_truth
            ]
            max_hits = min(len(ground_truth), k)
            ideal_dcg = sum(1 / math.log2(r + 1) for r in range(1, max_hits + 1))
            ap = sum(n_hits / r for n_hits, r in enumerate(hit_ranks, 1)) / max_hits
            user_metrics.append(
                (
                    ap,
                    len(hit_ranks) / k,
                    sum(1 / math.log2(r + 1) for r in hit_ranks) / ideal_dcg,
                )
            )
    return (len(user_metrics), *np.mean(user_metrics, axis=0))


def compute_popularity_precision(train, heldout, k=100):
    """Return precision@k when recommending the tracks with most listeners to all training users."""
    top_tracks = [
        track for track, _ in Counter(track for _, track in train).most_common(k)
    ]
    return compute_ranking_metrics({user: top_tracks for user, _ in train}, heldout, k)[
        2
    ]


def compute_mean_auc(rankings, train):
    """Return mean per-user AUC: the probability that a played track outranks an unplayed one."""
    user_aucs = []
    for user, played_tracks in group_tracks_by_user(train).items():
        is_played = np.array([track in played_tracks for track in rankings[user]])
        if not is_played.all():
            user_aucs.append(is_played.cumsum()[~is_played].mean() / len(played_tracks))
    return np.mean(user_aucs)
