"""Matrix factorisation with the WARP ranking loss (Weston, Bengio and Usunier, 2011).

For each observed user-track pair, negative tracks are sampled until one scores above the positive
track's score minus 1. The number of samples estimates the positive track's rank, and an Adagrad
step on that margin violation is weighted by the play count and by the logarithm of the rank.

Training is stratified (Gemulla et al., 2011). Users and tracks are hashed into B blocks each, which
partitions the pairs into a B by B grid and spreads a hot user or track over B cells. The cells on
one diagonal share no vectors, so they train in parallel, sampling negatives from their own track
block. An epoch processes the B diagonals sequentially. B is either configured or derived from the
size of the data, so the same data and settings give the same model on any cluster.
"""

from __future__ import annotations

import logging
import math
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    col,
    element_at,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from earshot.columns import BIAS, FEATURES, PAIR, TRACK, USER
from earshot.defaults import SEED
from earshot.functions.draws import random_vector
from earshot.models.cells import CELL, apply_per_cell, partition_cells_round_robin
from earshot.models.factors import FactorModel
from earshot.models.ratings import Ratings
from earshot.models.warp_cell import SQUARED_GRADIENTS, STATE_SCHEMA, CellTrainer
from earshot.sources.scratch import RollingCheckpointer, materialize, scratch_scope

logger = logging.getLogger(__name__)

# Sizes that fit comfortably in one Python worker. Configuring too small a B only logs a warning.
MAX_CELL_PAIRS = 5_000_000
MAX_BLOCK_VECTORS = 2_000_000

# The default B is at least DEFAULT_BLOCKS and leaves headroom for cells twice the average size.
DEFAULT_BLOCKS = 4
DEFAULT_CELL_PAIRS = 2_500_000


@dataclass(frozen=True)
class WarpSettings:
    """WARP hyperparameters. ``blocks`` (B) tasks train in parallel, each on 1 / B**2 of the pairs.

    By default B scales with the data to keep per-task memory bounded.
    """

    rank: int = 10
    epochs: int = 1
    learning_rate: float = 0.05
    max_sampled: int = 10
    seed: int = SEED
    blocks: int | None = None

    def __post_init__(self) -> None:
        n_blocks = DEFAULT_BLOCKS if self.blocks is None else self.blocks
        if min(self.rank, self.epochs, self.max_sampled, n_blocks) < 1:
            raise ValueError(
                f"rank, epochs, max_sampled and blocks must be at least 1: {self}"
            )

    def describe(self) -> dict:
        return {"algorithm": "warp", **asdict(self)}


def fit(ratings: Ratings, settings: WarpSettings = WarpSettings()) -> FactorModel:
    """Fit a model on integer-encoded ids. User biases do not affect ranking, so they stay 0."""
    model = None
    for epoch in range(1, settings.epochs + 1):
        model = train_epoch(model, ratings, settings, epoch)
    return model


def train_epoch(
    model: FactorModel | None, ratings: Ratings, settings: WarpSettings, epoch: int
) -> FactorModel:
    """Train one pass over all pairs, resuming from a model on integer-encoded ids if given."""
    n_blocks = settings.blocks or max(
        DEFAULT_BLOCKS, min_required_blocks(ratings, DEFAULT_CELL_PAIRS)
    )
    n_tracks = ratings.dictionaries.tracks.size
    if n_blocks < (min_blocks := min_required_blocks(ratings, MAX_CELL_PAIRS)):
        logger.warning(
            "%d blocks may not fit the tasks' memory; set at least %d",
            n_blocks,
            min_blocks,
        )

    def assign_block(key: str, is_track: Column | bool) -> Column:
        salt = lit(f"{settings.seed}|{epoch}")
        return pmod(xxhash64(salt, lit(is_track), key), n_blocks).cast("int")

    # On diagonal d, cell u pairs user block u with track block (u + d) mod B.
    def train_diagonal(state: DataFrame, pairs: DataFrame, diagonal: int) -> DataFrame:
        shift = when(col("is_track"), diagonal).otherwise(0)
        vectors = state.withColumn(
            CELL, pmod(assign_block("id", col("is_track")) - shift, n_blocks)
        )
        diagonal_pairs = pairs.filter(col("diagonal") == diagonal).drop("diagonal")
        entropy = (settings.seed % 2**64, epoch, diagonal)
        trainer = CellTrainer(
            settings.learning_rate, settings.max_sampled, n_tracks, entropy
        )
        inputs = (
            partition_cells_round_robin(df, n_blocks)
            for df in (vectors, diagonal_pairs)
        )
        return apply_per_cell(*inputs, trainer.new_state, STATE_SCHEMA, keep_left=True)

    assigned = ratings.pairs.withColumn(CELL, assign_block(USER, False))
    assigned = assigned.withColumn(
        "diagonal", pmod(assign_block(TRACK, True) - col(CELL), n_blocks)
    )
    state = _initialize_state(ratings, settings) if model is None else _to_state(model)
    with scratch_scope(assigned.sparkSession) as keep:
        pairs = materialize(
            assigned.hint("rebalance", "diagonal"), partition_by="diagonal"
        )
        checkpointer = RollingCheckpointer()
        for diagonal in range(n_blocks - 1):
            state = checkpointer.checkpoint(train_diagonal(state, pairs, diagonal))
        (state,) = keep(train_diagonal(state, pairs, n_blocks - 1))
    return _to_model(state, replace(settings, epochs=epoch, blocks=n_blocks))


def min_required_blocks(ratings: Ratings, pairs_per_cell: int) -> int:
    """Return the minimum block count whose cells fit in task memory. More blocks use more cores."""
    n_vectors = max(dictionary.size for dictionary in ratings.dictionaries)
    blocks_for_pairs = math.sqrt(ratings.n_pairs / pairs_per_cell)
    return math.ceil(max(1, blocks_for_pairs, n_vectors / MAX_BLOCK_VECTORS))


def _initialize_state(ratings: Ratings, settings: WarpSettings) -> DataFrame:
    """Initialize each user and track in the ratings with small random features and zero bias."""
    keys = [
        struct(lit(key == TRACK).alias("is_track"), col(key).alias("id"))
        for key in PAIR
    ]
    features = random_vector(
        settings.seed, settings.rank, 1 / settings.rank, "is_track", "id"
    )
    weights = array_append(features, (~col("is_track")).cast("double"))
    squared_grads = array_repeat(lit(1).cast("float"), settings.rank + 1)
    vectors = ratings.pairs.select(inline(array(*keys))).distinct()
    return vectors.withColumns(
        {"weights": weights.cast("array<float>"), SQUARED_GRADIENTS: squared_grads}
    )


def _to_state(model: FactorModel) -> DataFrame:
    def to_state_rows(factors: DataFrame, key: str, last_weight: Column) -> DataFrame:
        vectors = factors.select(
            lit(key == TRACK),
            key,
            array_append(FEATURES, last_weight),
            SQUARED_GRADIENTS,
        )
        return vectors.toDF("is_track", "id", "weights", SQUARED_GRADIENTS)

    users = to_state_rows(model.users, USER, lit(1).cast("float"))
    return users.unionByName(to_state_rows(model.tracks, TRACK, col(BIAS)))


def _to_model(state: DataFrame, settings: WarpSettings) -> FactorModel:
    def extract_factors(key: str, bias: Column) -> DataFrame:
        features = F.slice("weights", 1, settings.rank)
        vectors = state.filter(col("is_track") == (key == TRACK))
        return vectors.select("id", features, bias, SQUARED_GRADIENTS).toDF(
            key, FEATURES, BIAS, SQUARED_GRADIENTS
        )

    users = extract_factors(USER, lit(0).cast("float"))
    tracks = extract_factors(TRACK, element_at("weights", -1))
    return FactorModel.from_tables(users, tracks, settings.describe())
