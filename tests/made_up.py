"""Synthetic test tables. All accounts, track ids and player names are fictitious."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_USER = ("user_id", pa.int64())
_TRACK = ("recording_msid", pa.string())
_VECTOR_FIELDS = [("features", pa.list_(pa.float32())), ("bias", pa.float32())]
_RECOMMENDATIONS_TYPE = pa.list_(pa.struct([_TRACK, ("rating", pa.float32())]))
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

LOG_SCHEMA = pa.schema(
    [_USER, _TRACK, ("listened_at", _TIMESTAMP_TYPE), ("player", pa.string())]
)
COUNTS_SCHEMA = pa.schema([_USER, _TRACK, ("frequency", pa.int64())])
SCHEMAS = {
    "interactions_train": LOG_SCHEMA,
    "interactions_train_small": LOG_SCHEMA,
    "interactions_test": LOG_SCHEMA,
    "playcounts_train": COUNTS_SCHEMA,
    "playcounts_val": COUNTS_SCHEMA,
    "playcounts_test": COUNTS_SCHEMA,
    "model_users": pa.schema([_USER, *_VECTOR_FIELDS]),
    "model_tracks": pa.schema([_TRACK, *_VECTOR_FIELDS]),
    "refit_users": pa.schema([_USER, *_VECTOR_FIELDS]),
    "refit_tracks": pa.schema([_TRACK, *_VECTOR_FIELDS]),
    "submitted_lists": pa.schema(
        [
            _USER,
            ("recommender", pa.string()),
            ("recommendations", _RECOMMENDATIONS_TYPE),
        ]
    ),
}

# Ids that differ only in case, padding or Unicode form, and two that sort differently in UTF-8
# and UTF-16.
EDGE_CASE_TRACKS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "null",
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
]
EDGE_CASE_TRACKS += ["\N{HALFWIDTH WHITE CIRCLE}", "\N{MUSICAL NOTE}"]
TRACKS = [*EDGE_CASE_TRACKS, "x" * 2000, *(f"t{i}" for i in range(300))]
USERS = [-7, 0, 2**31, 2**63 - 1, *range(5, 500, 15)]
RADIO, HIT = USERS[2], TRACKS[0]


def write_file(path, rows, schema):
    """Write a Parquet file atomically so a running stream never reads a partial file."""
    temp_path = Path(path).with_name(".writing")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.replace(path)


def write_tables(data_dir, tables, n_files=3):
    """Write each list of rows as a multi-file Parquet table and return the directory path."""
    for name, rows in tables.items():
        for part in range(n_files):
            path = Path(data_dir, f"{name}.parquet", f"part-{part}.parquet")
            write_file(path, rows[part::n_files], SCHEMAS[name])
    return str(data_dir)


def make_edge_case_tables():
    rng = np.random.default_rng(7)
    train_log = _make_log_rows(rng, USERS[:-4], TRACKS[:-30], 1500)
    play_counts = _make_count_rows(rng, USERS[:-6], 900)
    train_mask = rng.random(len(play_counts)) < 0.8
    return {
        "interactions_train": train_log,
        "interactions_train_small": [
            *train_log[:700],
            (1, "only in the small log", None, None),
        ],
        "interactions_test": _make_log_rows(rng, USERS[1:], TRACKS, 500),
        "playcounts_train": [
            row for row, is_train in zip(play_counts, train_mask) if is_train
        ],
        "playcounts_val": [
            *(row for row, is_train in zip(play_counts, train_mask) if not is_train),
            (USERS[-1], "only in validation", 2),
        ],
        "playcounts_test": [
            *_make_count_rows(rng, USERS[1:], 400),
            (USERS[0], None, 3),
            (0, None, 1),
        ],
        "model_users": _make_vectors(rng, [*USERS[:-10], 999]),
        "model_tracks": _make_vectors(rng, [*TRACKS[:-40], "only in the model"]),
        "submitted_lists": _lists(rng),
        "refit_users": _make_vectors(rng, USERS[2:], rank=4),
        "refit_tracks": _make_vectors(rng, TRACKS[5:], rank=4),
    }


def _sample_tracks(rng, tracks, n):
    weights = 1 / np.arange(3, len(tracks) + 3)
    return [tracks[i] for i in rng.choice(len(tracks), n, p=weights / weights.sum())]


def _sample_pairs(rng, users, tracks, n):
    sampled_users = [users[i] for i in rng.integers(len(users), size=n)]
    return [
        *zip(sampled_users, _sample_tracks(rng, tracks, n)),
        *((RADIO, t) for t in tracks[:-20]),
    ]


def _make_log_rows(rng, users, tracks, n):
    start = datetime(2022, 1, 29, tzinfo=timezone.utc)
    rows = [
        (user, track, start + timedelta(minutes=int(rng.integers(7000))), "player 1.0")
        for user, track in _sample_pairs(rng, users, tracks, n)
    ]
    rows = [
        tuple(None if rng.random() < 0.03 else value for value in row) for row in rows
    ]
    unix_epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    rows += [(users[0], HIT, unix_epoch, "")] * (len(rows) // 2)
    rows += [(users[1], None, unix_epoch - timedelta(microseconds=1), None)] * (
        len(rows) // 8
    )
    rows.append((None, None, None, None))
    return [rows[i] for i in rng.permutation(len(rows))]


def _make_count_rows(rng, users, n):
    pairs = dict.fromkeys(_sample_pairs(rng, users, TRACKS, n))
    return [(user, track, int(rng.geometric(0.5))) for user, track in pairs]


def _make_vectors(rng, ids, rank=6):
    """Generate factor vectors with widely varying norms. About a third are identical and some are zero."""
    features = rng.normal(size=(len(ids), rank)) * rng.lognormal(size=(len(ids), 1))
    biases = rng.normal(scale=0.1, size=len(ids))
    features[::3], biases[::3] = features[0], biases[0]
    features[1::10], biases[1::20] = 0, 0
    return list(zip(ids, features.tolist(), biases.tolist()))


def _lists(rng):
    def make_recommendations(length):
        sampled_tracks = _sample_tracks(rng, TRACKS, length)
        tracks = [None if rng.random() < 0.05 else track for track in sampled_tracks]
        return [(track, None if rng.random() < 0.1 else 0.5) for track in tracks]

    rows = [
        (USERS[0], "idle", None),
        (USERS[1], "idle", []),
        (USERS[3], "blank", [None]),
    ]
    for recommender, users in (("mix", USERS), ("Mix", USERS[::2]), ("", USERS[2:3])):
        rows += [
            (user, recommender, make_recommendations(rng.choice([3, 100, 250])))
            for user in users
        ]
    return rows
