"""Exact ranking over the full catalogue without materializing the user-track cross join."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    floor,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from earshot.columns import PAIR, RECOMMENDATIONS, SCORE, TRACK, USER
from earshot.defaults import K
from earshot.models.blocks import BLOCK, Block, best_tracks, count_tracks_ahead
from earshot.models.catalogue import (
    Catalogue,
    SortedCatalogue,
    count_probes,
    build_user_block_queries,
)
from earshot.models.cells import to_lists
from earshot.models.factors import FactorModel
from earshot.operators.counts import has_ids
from earshot.operators.lists import filter_non_empty
from earshot.operators.metrics import match_lists
from earshot.operators.ranking import check_list_length, number_rows_per_group
from earshot.operators.skew import join_lookup, join_lookups
from earshot.sources.scratch import checkpoint, materialize, materialize_all

# Each search wave runs at most this many times the probes of all previous waves combined.
WAVE_GROWTH = 8

# Maximum number of lists per user that are merged in one aggregation group.
MERGE_FAN_IN = 64

# Maximum number of a user's target pairs batched into one query.
TARGETS_PER_QUERY = 64


def recommend(
    model: FactorModel,
    k: int = K,
    audience: DataFrame | None = None,
    heard: DataFrame | None = None,
    has_repeats: bool = True,
) -> DataFrame:
    """Return one row per user with their top ``k`` tracks and scores, ties broken by ascending id.

    ``audience`` restricts the result to its users, and ``heard`` holds user-track pairs to exclude.
    Set ``has_repeats=False`` if ``heard`` is a stored table with one row per pair, to read it
    directly without deduplication.

    All users first search the block with the highest score bound. Their current k-th best score
    becomes a threshold, and they continue only while the remaining blocks' upper bounds reach it.
    Thresholds are raised between waves.
    """
    catalogue = SortedCatalogue.of(model)
    users = model.vectors_of(audience)
    if not catalogue.sizes:
        return build_empty_lists(users, model.tracks)
    vectors = model.vectors_of(None)
    user_filter = None
    if heard is not None and audience is not None:
        # Checkpoint the users, since they are reused to filter the exclusions and in every wave.
        users = vectors = user_filter = checkpoint(users)
    exclusions = (
        None
        if heard is None
        else _group_exclusions_by_block(catalogue, heard, user_filter, has_repeats)
    )

    initial_probes = with_score_thresholds(users).withColumn(BLOCK, lit(0))
    lists = search_blocks(catalogue, initial_probes, {0: model.n_users}, k, exclusions)
    next_block, n_probes = 1, model.n_users
    while next_block < len(catalogue.sizes):
        lists = checkpoint(lists)
        users_with_depth = checkpoint(
            catalogue.with_depth(with_score_thresholds(vectors, lists, k))
        )
        pending = count_probes(users_with_depth, next_block)
        totals = accumulate(pending.values())
        wave = {
            b: pending[b]
            for b, n in zip(pending, totals)
            if n <= WAVE_GROWTH * n_probes
        }
        if wave:
            probes = build_user_block_queries(
                users_with_depth, next_block, next_block + len(wave)
            )
            new_lists = search_blocks(catalogue, probes, wave, k, exclusions)
            next_block, n_probes = next_block + len(wave), n_probes + sum(wave.values())
            lists = merge_lists(lists, new_lists, next_block, k)
        if wave == pending:
            break
    return lists.drop(BLOCK)


def match_model_recommendations(
    model: FactorModel, heldout: DataFrame, k: int = K, by: Sequence[str] = ()
) -> DataFrame:
    """Match recommendations against the held-out pairs of users in the model, for evaluation."""
    lists = recommend(model, k, audience=heldout)
    return match_lists(lists, heldout, k, by, judge_empty=True)


def rank_pairs(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add the ``score`` of each known pair and its ``catalogue_rank`` in the user's full ranking.

    The full ranking is never materialized. Each user's pairs are batched into queries. For each
    query, a block returns an array with the number of its tracks that outrank each pair, and the
    arrays are summed element-wise.
    """
    catalogue = SortedCatalogue.of(model)
    scored = materialize(model.score(pairs))
    target = struct(*(name for name in scored.columns if name != USER))
    queries = (
        number_rows_per_group(scored, [USER], [desc(SCORE), TRACK], "nth")
        .groupBy(USER, ceil(col("nth") / TARGETS_PER_QUERY).alias("bundle"))
        .agg(collect_list(target).alias("targets"), F.min(SCORE).alias("floor"))
    )
    queries = checkpoint(
        catalogue.with_depth(join_lookup(queries, model.vectors_of(None), USER))
    )
    counts = catalogue.serve(
        build_user_block_queries(queries, 0, len(catalogue.sizes)),
        count_probes(queries),
        _count_higher_ranked_per_batch,
        f"{USER} {dict(scored.dtypes)[USER]}, bundle bigint, ahead array<bigint>",
        spread_by=(USER, "bundle"),
    )
    sums = ", ".join(
        f"sum(get(ahead, {index})) + 1" for index in range(TARGETS_PER_QUERY)
    )
    ranks = counts.groupBy(USER, "bundle").agg(expr(f"array({sums})").alias("ranks"))
    ranked = queries.join(ranks, [USER, "bundle"]).select(
        USER, "ranks", posexplode("targets")
    )
    return ranked.select(USER, "col.*", get("ranks", "pos").alias("catalogue_rank"))


def build_empty_lists(users: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return an empty recommendation list per user, for a model with no tracks."""
    return users.select(USER, array().cast(list_type(tracks)).alias(RECOMMENDATIONS))


def with_score_thresholds(
    vectors: DataFrame, lists: DataFrame | None = None, k: int = K
) -> DataFrame:
    """Add ``floor``: the score needed to enter a user's top ``k``, or -inf until it is full."""
    no_threshold = lit(float("-inf"))
    if lists is None:
        return vectors.withColumn("floor", no_threshold)
    kth_score = get(RECOMMENDATIONS, k - 1)[SCORE]
    return vectors.join(
        lists.select(USER, coalesce(kth_score, no_threshold).alias("floor")), USER
    )


def search_blocks(
    catalogue: Catalogue,
    visits: DataFrame,
    n_visits: Mapping[int, int],
    k: int,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """For each probe in ``visits``, return its block's top ``k`` tracks that reach ``floor``."""
    if exclusions is not None:
        visits = visits.join(exclusions, [USER, BLOCK], "left")
    user_type = dict(visits.dtypes)[USER]
    schema = f"{USER} {user_type}, {BLOCK} int, {RECOMMENDATIONS} {list_type(catalogue.tracks)}"
    # A probe with a large k takes the time and memory of several default-sized probes.
    load = {
        block: n * math.ceil(check_list_length(k) / K) for block, n in n_visits.items()
    }
    return catalogue.serve(visits, load, partial(best_tracks, k=k), schema)


def merge_lists(
    lists: DataFrame, new_lists: DataFrame, n_blocks: int, k: int
) -> DataFrame:
    """Merge ``new_lists`` into each user's top ``k`` by tree aggregation over adjacent blocks."""
    merged = lists.unionByName(filter_non_empty(new_lists))
    partials = collect_list(RECOMMENDATIONS)
    top_k = when(size(partials) == 1, partials[0]).otherwise(
        best_first(flatten(partials), k)
    )
    while n_blocks > 1:
        block_group = floor(col(BLOCK) / MERGE_FAN_IN).cast("int").alias(BLOCK)
        merged = merged.groupBy(USER, block_group).agg(top_k.alias(RECOMMENDATIONS))
        n_blocks = math.ceil(n_blocks / MERGE_FAN_IN)
    return merged


def _count_higher_ranked_per_batch(visits: pa.Table, block: Block) -> pa.Table:
    probe_rows, n_ahead = count_tracks_ahead(visits, block).columns
    counts = to_lists(
        n_ahead.combine_chunks(), np.bincount(probe_rows, minlength=len(visits))
    )
    return visits.select([USER, "bundle"]).append_column("ahead", counts)


def list_type(tracks: DataFrame) -> str:
    """Return the DDL type of a recommendation list, using the id type of ``tracks``."""
    return f"array<struct<{TRACK}: {dict(tracks.dtypes)[TRACK]}, {SCORE}: double>>"


def best_first(entries: Column, k: int) -> Column:
    """Return the top ``k`` entries by descending score, ties broken by ascending id."""
    keyed = transform(
        entries, lambda entry: struct(-entry[SCORE], entry.alias("entry"))
    )
    return F.slice(sort_array(keyed), 1, k)["entry"]


def _group_exclusions_by_block(
    catalogue: Catalogue, heard: DataFrame, users: DataFrame | None, has_repeats: bool
) -> DataFrame:
    """Collect seen tracks per user and block, restricted to ``users`` if given.

    Grouping by block limits each array to the block size.
    """
    pairs = heard.filter(has_ids()).select(*PAIR)
    if has_repeats:
        pairs = materialize(pairs.distinct())
    lookups = {} if users is None else {USER: users.select(USER)}
    lookups[TRACK] = catalogue.tracks.select(TRACK, BLOCK)
    joined = join_lookups(pairs, dict(zip(lookups, materialize_all(*lookups.values()))))
    return materialize(
        joined.groupBy(USER, BLOCK).agg(collect_list(TRACK).alias("heard"))
    )
