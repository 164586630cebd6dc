"""Approximate top-k recommendations for catalogues that are too expensive to search exactly.

Exact search prunes tracks with small vector norms, so it slows down when many norms are similar.
This module clusters the tracks instead, and summarises each block of a cluster by the mean and
variance of its vectors. These give the distribution of a user's scores in the block.

Each user's most promising block is searched first. For every other block, a normal approximation
estimates how many tracks exceed the user's k-th score. The least promising blocks are pruned while
their total expected misses stay within the ``recall`` target. Real clusters have heavier tails than
a normal distribution, so at least the ``reach`` most promising tracks are always scored per user.

Similar blocks share a shard, and a user is routed once to each shard that holds a block they need.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    explode,
    length,
    lit,
    pmod,
    transform,
)

from earshot.columns import BIAS, FEATURES, RECOMMENDATIONS, TRACK, USER
from earshot.defaults import SEED, K
from earshot.functions.vectors import norm
from earshot.models.blocks import BLOCK, BLOCKS
from earshot.models.catalogue import Catalogue, ShardedCatalogue, count_blocks
from earshot.models.cells import to_doubles, to_lists, to_matrix
from earshot.models.factors import FactorModel
from earshot.models.search import build_empty_lists, with_score_thresholds
from earshot.models.shortlists import CANDIDATES, CandidateSelector, merge_candidates
from earshot.operators.ranking import check_list_length
from earshot.session import create_local_table
from earshot.sources.scratch import checkpoint, materialize_with_count

CLUSTERING_ITERATIONS = 5
BISECTION_ITERATIONS = 10

# Users per routing batch. Their score estimates for all blocks are held in memory at once.
ROUTING_USERS = 256

# Each task holds one shard. Shard size is measured in values: a vector plus ID_VALUES per track.
MIN_SHARDS = 6
MAX_SHARD_VALUES = 1 << 24
ID_VALUES = 5


def recommend_approximately(
    model: FactorModel,
    k: int = K,
    recall: float = 0.97,
    clusters: int | None = None,
    reach: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return full-length top-k lists with exact scores and approximately the given ``recall``.

    By default, ``clusters`` is chosen so that each cluster holds at least several times ``k``
    tracks, and ``reach`` covers ``1.5 * sqrt(clusters)`` clusters of average size.
    """
    if not 0 <= recall <= 1 or clusters is not None and clusters < 1:
        raise ValueError(
            f"recall must be a share and clusters positive: {recall}, {clusters}"
        )
    users = model.vectors_of(None)
    if not model.n_tracks:
        return build_empty_lists(users, model.tracks)
    cluster_size = max(4 * check_list_length(k), 4 * math.sqrt(model.n_tracks))
    n_clusters = clusters or math.ceil(model.n_tracks / cluster_size)
    catalogue, block_stats = _cluster_tracks(model, n_clusters, seed)

    n_values = model.n_tracks * (model.rank + ID_VALUES)
    n_shards = max(MIN_SHARDS, math.ceil(n_values / MAX_SHARD_VALUES))
    sharded = ShardedCatalogue(
        catalogue.tracks, catalogue.sizes, block_stats.shelves(n_shards)
    )
    selector = CandidateSelector(sharded, k)
    schema = f"{_schema_ddl(users.select(USER))}, {CANDIDATES} binary"

    first_routes = _route_users(
        with_score_thresholds(users), partial(block_stats.best_block, k=k)
    )
    queries = first_routes.withColumn(BLOCK, col(BLOCKS)[0]).drop(BLOCKS)
    query_counts = _count_by_block(first_routes)
    first_load = {block: n * math.ceil(k / K) for block, n in query_counts.items()}
    first_pass = catalogue.serve(
        queries, first_load, selector.from_block, f"{schema}, floor double"
    )
    first_pass = checkpoint(first_pass)

    searched = queries.drop("floor").withColumnRenamed(BLOCK, "searched")
    reach = 1.5 * model.n_tracks / math.sqrt(n_clusters) if reach is None else reach
    select_blocks = partial(
        block_stats.worthwhile, k=k, recall=recall, reach=max(k, reach)
    )
    second_routes = _route_users(
        searched.join(first_pass.drop(CANDIDATES), USER), select_blocks
    ).drop("searched")
    second_load = _count_by_block(second_routes)
    second_pass = sharded.serve(
        sharded.visits(second_routes), second_load, selector.from_shelf, schema
    )
    candidates = first_pass.drop("floor").unionByName(
        second_pass.filter(length(CANDIDATES) > 0)
    )
    return merge_candidates(selector, candidates, catalogue.tracks, model.n_users)


def similar_tracks(
    tracks: DataFrame,
    rank: int,
    k: int = 10,
    recall: float = 0.97,
    clusters: int | None = None,
    reach: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return each track's approximate ``k`` nearest neighbours, scored by cosine similarity.

    A track is never its own neighbour. All-zero vectors cannot be normalized and are excluded.
    """
    nonzero = tracks.withColumn("length", norm(FEATURES, rank)).filter(
        col("length") > 0
    )
    unit_vector = transform(FEATURES, lambda value: value / col("length")).alias(
        FEATURES
    )
    normalized, n_tracks = materialize_with_count(
        nonzero.select(TRACK, unit_vector, lit(0.0).alias(BIAS))
    )
    queries = normalized.withColumnRenamed(TRACK, USER)
    model = FactorModel(queries, normalized, rank, n_tracks, n_tracks)
    ranked = recommend_approximately(
        model, check_list_length(k) + 1, recall, clusters, reach, seed
    )
    neighbours = F.filter(RECOMMENDATIONS, lambda entry: entry[TRACK] != col(USER))
    return ranked.select(
        col(USER).alias(TRACK), F.slice(neighbours, 1, k).alias(RECOMMENDATIONS)
    )


@dataclass(frozen=True)
class _BlockStats:
    """Size, mean and variance of each block, indexed by block id; the bias is the last dimension.

    The arrays are serialized with each task and have at most ``n_clusters + MAX_BLOCKS`` rows.
    """

    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def best_block(self, users: pa.Table, k: int) -> np.ndarray:
        """Return a mask of each user's best block among those large enough to fill a top-k list."""
        means, stds = self._moments(users)
        priority = np.where(
            self.sizes >= min(k, self.sizes.max()), means + stds, -np.inf
        )
        return np.arange(len(self.sizes)) == priority.argmax(axis=1)[:, None]

    def worthwhile(
        self, users: pa.Table, k: int, recall: float, reach: float
    ) -> np.ndarray:
        """Return a mask of the extra blocks each user needs to meet ``recall`` and ``reach``."""
        means, stds = self._moments(users)

        def estimate_hits(thresholds: np.ndarray) -> np.ndarray:
            # In a zero-variance block, either all tracks exceed the threshold or none do.
            fallback = np.where(means > thresholds, -np.inf, np.inf)
            z_scores = np.divide(thresholds - means, stds, out=fallback, where=stds > 0)
            return self.sizes * _normal_tail(z_scores)

        # Estimate the final k-th score by bisecting for the score that k tracks should exceed.
        # The first-pass threshold (``floor``) is a lower bound on it.
        low = (means - 4 * stds).min(axis=1, keepdims=True)
        high = (means + 8 * stds).max(axis=1, keepdims=True)
        for _ in range(BISECTION_ITERATIONS):
            middle = (low + high) / 2
            has_k_hits = estimate_hits(middle).sum(axis=1, keepdims=True) >= k
            low = np.where(has_k_hits, middle, low)
            high = np.where(has_k_hits, high, middle)
        lower_bounds = (to_doubles(users["floor"]) - to_doubles(users[BIAS]))[:, None]
        expected_hits = estimate_hits(np.maximum(low, lower_bounds))
        is_searched = (
            np.arange(len(self.sizes)) == np.asarray(users["searched"])[:, None]
        )
        expected_hits[is_searched] = np.inf

        order = np.argsort(expected_hits, axis=1)
        misses = np.take_along_axis(expected_hits, order, axis=1).cumsum(axis=1)
        remaining = self.sizes.sum() - self.sizes[order].cumsum(axis=1)
        needed = np.empty_like(is_searched)
        np.put_along_axis(
            needed, order, (misses > (1 - recall) * k) | (remaining < reach), axis=1
        )
        return needed & ~is_searched & (self.sizes > 0)

    def shelves(self, n_shards: int) -> list[int]:
        """Assign blocks to shards by recursive bisection along the first principal component."""
        shard_ids = np.zeros(len(self.sizes), int)

        def assign_shards(blocks: np.ndarray, first_shard: int, n_shards: int) -> None:
            shard_ids[blocks] = first_shard
            if min(n_shards, len(blocks)) > 1:
                centred = self.means[blocks] - self.means[blocks].mean(axis=0)
                principal_axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
                blocks = blocks[np.argsort(centred @ principal_axis)]
                n_left = n_shards // 2
                sizes = self.sizes[blocks]
                is_left = (sizes.cumsum() - sizes / 2) * n_shards < sizes.sum() * n_left
                assign_shards(blocks[is_left], first_shard, n_left)
                assign_shards(blocks[~is_left], first_shard + n_left, n_shards - n_left)

        assign_shards(np.flatnonzero(self.sizes), 0, n_shards)
        return shard_ids.tolist()

    def _moments(self, users: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        user_factors = np.c_[to_matrix(users[FEATURES]), np.ones(len(users))]
        return user_factors @ self.means.T, np.sqrt(user_factors**2 @ self.variances.T)


def _normal_tail(z_scores: np.ndarray) -> np.ndarray:
    """Approximate the standard normal survival function, with a relative error of at most 6%."""
    x = z_scores.clip(0, 30)
    bound = (
        np.exp(-x * x / 2) * math.sqrt(2 / math.pi) / (x + np.sqrt(x * x + 8 / math.pi))
    )
    return np.where(z_scores < 0, 1 - bound, bound)


def _cluster_tracks(
    model: FactorModel, n_clusters: int, seed: int
) -> tuple[Catalogue, _BlockStats]:
    """Partition the catalogue into blocks of similar tracks. Large clusters span several blocks."""
    spark = model.tracks.sparkSession
    features = col(FEATURES).cast("array<double>")
    clustered = model.tracks.select(TRACK, FEATURES, BIAS, lit(0).alias("cluster"))
    if n_clusters > 1:
        # Scale the bias so that equal distances in bias and in features affect a score equally.
        point = array_append(features, col(BIAS) / model.typical_user_length())
        points = clustered.drop("cluster").withColumn("point", array_to_vector(point))
        kmeans = KMeans(
            k=n_clusters,
            featuresCol="point",
            predictionCol="cluster",
            initMode="random",
            maxIter=CLUSTERING_ITERATIONS,
            seed=seed,
        )
        clustered = kmeans.fit(points).transform(points).drop("point")
    clustered = checkpoint(clustered)

    layout, n_blocks = [], 0
    for cluster, size in sorted(clustered.groupBy("cluster").count().collect()):
        n_cluster_blocks = count_blocks(size, model.n_tracks)
        layout.append((cluster, n_blocks, n_cluster_blocks))
        n_blocks += n_cluster_blocks
    clusters = broadcast(
        create_local_table(spark, layout, "cluster int, first int, parts int")
    )
    block = col("first") + pmod(F.hash(TRACK), "parts")
    assigned = clustered.join(clusters, "cluster").select(
        TRACK, FEATURES, BIAS, block.alias(BLOCK)
    )

    vector = array_to_vector(array_append(features, col(BIAS).cast("double")))
    moments = Summarizer.metrics("count", "mean", "variance").summary(vector)
    sizes = np.zeros(n_blocks, int)
    means, variances = np.zeros((2, n_blocks, model.rank + 1))
    for block_id, (size, mean, variance) in (
        assigned.groupBy(BLOCK).agg(moments).collect()
    ):
        sizes[block_id], means[block_id], variances[block_id] = (
            size,
            mean.toArray(),
            variance.toArray(),
        )
    return Catalogue(assigned, sizes.tolist()), _BlockStats(sizes, means, variances)


def _route_users(
    users: DataFrame, select_blocks: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Add a ``blocks`` column from the users-by-blocks mask returned by ``select_blocks``."""

    def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROUTING_USERS):
                chunk = batch.slice(start, ROUTING_USERS)
                mask = select_blocks(chunk)
                blocks = pa.array(np.nonzero(mask)[1], pa.int32())
                yield chunk.append_column(BLOCKS, to_lists(blocks, mask.sum(axis=1)))

    return checkpoint(
        users.mapInArrow(add_blocks, f"{_schema_ddl(users)}, {BLOCKS} array<int>")
    )


def _count_by_block(routes: DataFrame) -> dict[int, int]:
    return dict(
        routes.select(explode(BLOCKS).alias(BLOCK)).groupBy(BLOCK).count().collect()
    )


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
