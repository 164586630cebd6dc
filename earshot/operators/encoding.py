"""Dictionary encoding of user and track ids as contiguous integer indices."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from earshot.columns import FREQUENCY, TRACK, TRACK_NUMBER, USER, USER_NUMBER
from earshot.operators.counts import has_ids, union_with_label
from earshot.operators.ranking import number_rows
from earshot.operators.skew import join_lookup, join_lookups
from earshot.session import run_concurrently
from earshot.sources.splits import Splits

INDEX_COLUMNS = {USER: USER_NUMBER, TRACK: TRACK_NUMBER}
MAX_INDEX = 2**31 - 1


@dataclass(frozen=True)
class Dictionary:
    """A lookup table that maps the ``size`` ids in column ``key`` one-to-one to integer indices."""

    key: str
    entries: DataFrame
    size: int

    @property
    def number(self) -> str:
        """The name of the index column."""
        return INDEX_COLUMNS[self.key]

    def encode(self, table: DataFrame) -> DataFrame:
        """Add the index column, which is null for null or unknown ids."""
        encoded = join_lookup(table, self.entries, self.key, "left")
        return encoded.select(*table.columns, self.number)


class Dictionaries(NamedTuple):
    """The user and track dictionaries of an interaction matrix."""

    users: Dictionary
    tracks: Dictionary


def fit_dictionary(table: DataFrame, key: str, after: int = 0) -> Dictionary:
    """Index a table's distinct non-null ids in ascending order, starting at ``after + 1``."""
    index_column = INDEX_COLUMNS[key]
    ids = table.select(key).filter(col(key).isNotNull()).distinct()
    indexed, size = number_rows(ids, [key], index_column)
    if after + size > MAX_INDEX:
        raise OverflowError(f"{after + size} values of {key} do not fit 32-bit numbers")
    return Dictionary(
        key,
        indexed.withColumn(index_column, (col(index_column) + after).cast("int")),
        size,
    )


def fit_dictionaries(splits: Splits) -> Dictionaries:
    """Fit the user and track dictionaries on all splits, so indices are consistent across them."""
    pairs = union_with_label(splits).filter(has_ids())
    fit_tasks = [partial(fit_dictionary, pairs, key) for key in (USER, TRACK)]
    return Dictionaries(*run_concurrently(pairs.sparkSession, fit_tasks))


def index_new_ids(entries: DataFrame, table: DataFrame, key: str) -> Dictionary:
    """Return new dictionary entries for a table's unknown ids. Existing indices are unchanged."""
    last_index = entries.agg(F.max(INDEX_COLUMNS[key])).first()[0] or 0
    new_ids = table.select(key).distinct().join(entries, key, "left_anti")
    return fit_dictionary(new_ids, key, after=last_index)


def in_numbers(counts: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Replace the ids in a play-count table with the integer indices that model fitting needs."""
    lookups = {dictionary.key: dictionary.entries for dictionary in dictionaries}
    encoded = join_lookups(counts.filter(has_ids()), lookups, "left")
    return encoded.select(
        *(col(INDEX_COLUMNS.get(c, c)).alias(c) for c in counts.columns)
    )


def rating_triples(encoded: DataFrame) -> DataFrame:
    """Select the user, track index and play count columns needed for matrix factorisation."""
    return encoded.select(USER, TRACK_NUMBER, FREQUENCY)


def interaction_matrix(counts: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return the sparse user-by-track matrix's entries and shape. Other columns are preserved."""
    return in_numbers(counts, dictionaries).select(
        *(name for name in counts.columns if name not in (USER, TRACK, FREQUENCY)),
        col(USER).alias("user_idx"),
        col(TRACK).alias("track_idx"),
        col(FREQUENCY).cast("double").alias("weight"),
        lit(dictionaries.users.size).cast("bigint").alias("n_users"),
        lit(dictionaries.tracks.size).cast("bigint").alias("n_tracks"),
    )
