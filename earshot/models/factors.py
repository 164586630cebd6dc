"""A latent factor model stored as DataFrames of user and track vectors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, size

from earshot.columns import BIAS, FEATURES, SCORE, TRACK, USER
from earshot.functions.vectors import dot, norm
from earshot.operators.counts import distinct_users, union_with_label
from earshot.operators.encoding import INDEX_COLUMNS, Dictionaries, Dictionary
from earshot.operators.skew import join_lookups


class ModelError(ValueError):
    """Raised when a model is inconsistent or was only partially saved."""


@dataclass(frozen=True)
class FactorModel:
    """User and track vectors and biases. A pair's score is the dot product plus both biases.

    Each DataFrame has an id column, ``features`` and ``bias``, and may have additional columns.
    """

    users: DataFrame
    tracks: DataFrame
    rank: int
    n_users: int
    n_tracks: int
    settings: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_tables(
        cls,
        users: DataFrame,
        tracks: DataFrame,
        settings: Mapping[str, Any] | None = None,
    ) -> FactorModel:
        """Build a model, inferring rank and row counts. All vectors must have the same length."""
        settings = settings or {}
        vectors = union_with_label(
            {"user": users.select(FEATURES), "track": tracks.select(FEATURES)}, "side"
        )
        length = coalesce(size(FEATURES), lit(-1))
        stats = (
            vectors.groupBy("side")
            .agg(F.count("*"), F.min(length), F.max(length))
            .collect()
        )
        lengths = {value for _, _, *min_max in stats for value in min_max}
        if len(lengths) > 1 or -1 in lengths:
            raise ModelError(f"the model's vectors differ in length: {sorted(lengths)}")
        counts = {side: count for side, count, *_ in stats}
        rank = max(lengths, default=settings.get("rank", 0))
        return cls(
            users, tracks, rank, counts.get("user", 0), counts.get("track", 0), settings
        )

    def vectors_of(self, audience: DataFrame | None) -> DataFrame:
        """Return the vectors of the users in ``audience``, or of all users if it is ``None``."""
        vectors = self.users.select(USER, FEATURES, BIAS)
        if audience is None:
            return vectors
        return vectors.join(distinct_users(audience), USER, "left_semi")

    def typical_user_length(self) -> float:
        """Return the mean L2 norm of the user vectors, or 1 if it is zero or there are no users."""
        return self.users.agg(avg(norm(FEATURES, self.rank))).first()[0] or 1.0

    def attach_vectors(self, pairs: DataFrame) -> DataFrame:
        """Join user and track features and biases onto ``pairs``, dropping unmatched rows."""
        users = self.users.select(USER, FEATURES, BIAS).toDF(
            USER, "user_features", "user_bias"
        )
        tracks = self.tracks.select(TRACK, FEATURES, BIAS)
        tracks = tracks.toDF(TRACK, "track_features", "track_bias")
        return join_lookups(pairs, {TRACK: tracks, USER: users})

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a ``score`` column, dropping pairs whose user or track is not in the model."""
        product = dot("user_features", "track_features", self.rank)
        score = product + col("user_bias") + col("track_bias")
        return self.attach_vectors(pairs).select(*pairs.columns, score.alias(SCORE))

    def decoded(self, dictionaries: Dictionaries) -> FactorModel:
        """Restore the original ids of a model fitted on integer indices, keeping the indices."""

        def decode(factors: DataFrame, dictionary: Dictionary) -> DataFrame:
            indexed = factors.withColumnRenamed(dictionary.key, dictionary.number)
            return dictionary.entries.join(indexed, dictionary.number)

        users, tracks = map(decode, (self.users, self.tracks), dictionaries)
        return replace(self, users=users, tracks=tracks)

    def in_numbers(self) -> FactorModel:
        """Replace ids with integer indices, undoing ``decoded`` to resume training a saved model."""
        users = self.users.drop(USER).withColumnRenamed(INDEX_COLUMNS[USER], USER)
        tracks = self.tracks.drop(TRACK).withColumnRenamed(INDEX_COLUMNS[TRACK], TRACK)
        return replace(self, users=users, tracks=tracks)

    def as_rows(self) -> DataFrame:
        """Union users and tracks as ``side``, ``entity_id`` (string), ``features`` and ``bias``."""

        def to_rows(factors: DataFrame, id_col: str) -> DataFrame:
            return factors.select(
                col(id_col).cast("string").alias("entity_id"), FEATURES, BIAS
            )

        return union_with_label(
            {"user": to_rows(self.users, USER), "track": to_rows(self.tracks, TRACK)},
            "side",
        )
