"""Jobs that encode user and track IDs as integer indices for matrix models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from earshot.columns import LISTENED_AT, PAIR, TRACK, TRACK_NUMBER
from earshot.operators import encoding
from earshot.operators.counts import has_ids, union_with_label
from earshot.session import run_concurrently
from earshot.sources import files
from earshot.sources.logs import LOG_COLUMNS, log_path, read_interactions
from earshot.sources.models import save_dictionaries
from earshot.sources.scratch import frees_scratch, output_folder
from earshot.sources.splits import read_splits, write_splits
from earshot.sources.tables import read_table
from earshot.sources.upserts import UpsertTable


@frees_scratch
def encode_splits(
    spark: SparkSession, folder: str, size: str = "all", output: str | None = None
) -> DataFrame:
    """Encode all three splits with a shared track dictionary and write them.

    The dictionaries are saved alongside the splits so model jobs can load both with ``encoded``.
    """
    splits = read_splits(spark, folder, size)
    dictionaries = encoding.fit_dictionaries(splits)
    encoded = {
        name: dictionaries.tracks.encode(df.filter(has_ids()))
        for name, df in splits.items()
    }
    output = output_folder(spark, output, "encode_splits")
    write = partial(write_splits, encoded, output, size, encoded=True)
    saved, _ = run_concurrently(
        spark, [write, partial(save_dictionaries, dictionaries, output, size)]
    )
    return union_with_label(saved)


def dense_encode_log(spark: SparkSession, folder: str, size: str = "all") -> DataFrame:
    """Add a contiguous track index, ordered by track ID, to every listen in the training log."""
    log = read_interactions(spark, folder, size).select(*PAIR, LISTENED_AT)
    return encoding.fit_dictionary(log, TRACK).encode(log)


@frees_scratch
def fit_dictionaries(
    spark: SparkSession, folder: str, size: str = "all", output: str | None = None
) -> DataFrame:
    """Write one user dictionary and one track dictionary that cover all splits."""
    dictionaries = encoding.fit_dictionaries(read_splits(spark, folder, size))
    saved = save_dictionaries(
        dictionaries, output_folder(spark, output, "fit_dictionaries")
    )
    users, tracks = (
        d.entries.select(col(d.key).cast("string"), d.number) for d in saved
    )
    mappings = {
        "user": users.toDF("entity_id", "idx"),
        "track": tracks.toDF("entity_id", "idx"),
    }
    return union_with_label(mappings, "side")


def interaction_matrix(
    spark: SparkSession, folder: str, size: str = "all"
) -> DataFrame:
    """Build a sparse user-by-track weight matrix for each split, all with the same shape."""
    splits = read_splits(spark, folder, size)
    return encoding.interaction_matrix(
        union_with_label(splits), encoding.fit_dictionaries(splits)
    )


def rating_triples(spark: SparkSession, folder: str, size: str = "all") -> DataFrame:
    """Return train as (user, track index, frequency) triples, indexing tracks over all splits."""
    splits = read_splits(spark, folder, size)
    track_dictionary = encoding.fit_dictionary(union_with_label(splits), TRACK)
    return encoding.rating_triples(track_dictionary.encode(splits["train"]))


@frees_scratch
def extend_track_dictionary(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert a batch's new tracks into the stored dictionary, preserving existing indices.

    If ``output`` has no dictionary, one is initialized from the training log. ``delivery`` is the
    path of the incoming log and defaults to the test log. ``is_new`` flags tracks added since
    initialization.
    """
    path = files.join(
        output_folder(spark, output, "extend_track_dictionary"), "track_dictionary"
    )
    table = UpsertTable(
        spark, path, f"{TRACK} string, {TRACK_NUMBER} int, is_new boolean"
    )
    listens = read_table(spark, delivery or log_path(folder, "test"), LOG_COLUMNS)
    if not table.commits:
        initial_dictionary = encoding.fit_dictionary(
            read_interactions(spark, folder), TRACK
        )
        table.replace(
            initial_dictionary.entries.withColumn("is_new", lit(False)), version=0
        )
    new_tracks = encoding.index_new_ids(table.read(), listens, TRACK)
    if new_tracks.size:
        table.upsert(
            new_tracks.entries.withColumn("is_new", lit(True)), table.next_version()
        )
    return table.read()
