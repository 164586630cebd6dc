"""Column names shared by all tables."""

from pyspark.sql import DataFrame

USER = "user_id"
TRACK = "recording_msid"
PAIR = [USER, TRACK]

LISTENED_AT = "listened_at"
FREQUENCY = "frequency"
SPLIT = "split"

# Contiguous integer surrogate keys for the ids, used in encoded tables and models.
USER_NUMBER = "user_id_numeric"
TRACK_NUMBER = "recording_msid_numeric"

FEATURES = "features"
BIAS = "bias"

RECOMMENDER = "recommender"
RECOMMENDATIONS = "recommendations"
RANK = "rank"
SCORE = "score"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name = f"_{name}"
    return name
