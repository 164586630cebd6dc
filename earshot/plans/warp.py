"""Fit, tune and evaluate factor models with the WARP ranking loss.

When ``encoded`` is set, a job reads the splits and dictionaries written by ``encode_splits``.
"""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.defaults import K
from earshot.models import warp
from earshot.models.factors import FactorModel
from earshot.models.warp import WarpSettings
from earshot.operators import metrics
from earshot.operators.encoding import in_numbers
from earshot.operators.lists import flatten
from earshot.plans import training
from earshot.session import run_concurrently, create_local_table
from earshot.sources import files
from earshot.sources.models import load_model, save_model
from earshot.sources.progress import StageTracker
from earshot.sources.reports import write_report
from earshot.sources.scratch import frees_scratch, materialize, output_folder
from earshot.sources.splits import find_split


def fit_warp(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    output: str | None = None,
    settings: WarpSettings = WarpSettings(),
    encoded: bool = False,
) -> DataFrame:
    """Fit factor vectors and biases on the train split, then save and return them."""
    inputs = training.read_inputs(spark, folder, size, encoded, ("train",))
    output = output_folder(spark, output, "fit_warp")
    return training.fit_and_save(warp.fit, inputs, settings, output).as_rows()


def recommend_warp(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    output: str | None = None,
    settings: WarpSettings = WarpSettings(),
    k: int = K,
    encoded: bool = False,
) -> DataFrame:
    """Fit the WARP model and publish the top ``k`` tracks for each test user seen in training."""
    inputs = training.read_inputs(spark, folder, size, encoded, ("train", "test"))
    output = output_folder(spark, output, "recommend_warp")
    model = training.fit_and_save(warp.fit, inputs, settings, output)
    return flatten(training.publish_lists(model, inputs.splits["test"], k, output))


def evaluate_warp(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    output: str | None = None,
    settings: WarpSettings = WarpSettings(),
    user_share: float = 1.0,
    k: int = K,
    encoded: bool = False,
) -> DataFrame:
    """Fit and save the WARP model, then evaluate the saved model on the validation and test splits.

    Cold-start users have no factor vector and are excluded; ``n_users`` counts the remaining users.
    """
    sample_options = {"user_share": user_share, "seed": settings.seed, "exact": True}
    inputs = training.read_inputs(spark, folder, size, encoded, **sample_options)
    output = output_folder(spark, output, "evaluate_warp")
    model = training.fit_and_save(warp.fit, inputs, settings, output)
    return training.score_on_heldout(model, inputs.splits, k)


@frees_scratch
def tune_warp_epochs(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    output: str | None = None,
    settings: WarpSettings = WarpSettings(epochs=5),
    k: int = K,
    encoded: bool = False,
) -> DataFrame:
    """Train a WARP model one epoch at a time and flag the epoch with the best validation MAP.

    Each epoch's model is saved under ``output/epochs``, and the report records the best model's
    path. Rerunning with the same ``output`` resumes after the last completed epoch, optionally
    with a higher epoch count.
    """
    splits, encode = training.read_inputs(
        spark, folder, size, encoded, ("train", "val")
    )
    output = output_folder(spark, output, "tune_warp_epochs")
    fixed_settings = {**settings.describe(), "epochs": None, "k": k}
    input_paths = [find_split(spark, folder, name, size, encoded) for name in splits]
    tracker = StageTracker(
        spark, output, "tune_warp_epochs", fixed_settings, input_paths
    )
    epochs = range(1, settings.epochs + 1)
    paths = {epoch: files.join(output, "epochs", str(epoch)) for epoch in epochs}
    get_ratings = cache(encode)
    saved_models: dict[int, FactorModel] = {}

    def get_model(epoch: int) -> FactorModel:
        return saved_models.get(epoch) or load_model(spark, paths[epoch])

    def train(epoch: int) -> float:
        previous = get_model(epoch - 1).in_numbers() if epoch > 1 else None
        model, seconds = training.timed(
            warp.train_epoch, previous, get_ratings(), settings, epoch
        )
        saved_models[epoch] = save_model(
            model.decoded(get_ratings().dictionaries), paths[epoch]
        )
        return seconds

    def validate(epoch: int) -> dict:
        return {
            "epoch": epoch,
            **training.measure(get_model(epoch).in_numbers(), encoded_val, k),
        }

    fit_seconds = [
        tracker.once(f"train_{epoch}", partial(train, epoch)) for epoch in epochs
    ]
    if not all(tracker.is_done(f"validate_{epoch}") for epoch in epochs):
        # Arrays of integer indices are much smaller than arrays of raw IDs.
        encoded_val = materialize(in_numbers(splits["val"], get_ratings().dictionaries))
    scores = run_concurrently(
        spark,
        [partial(tracker.once, f"validate_{e}", partial(validate, e)) for e in epochs],
    )
    results = create_local_table(
        spark,
        [
            (s["epoch"], s["n_users"], s["map_at_k"], s["precision_at_k"])
            for s in scores
        ],
        "epoch int, n_users bigint, map_at_k double, precision_at_k double",
    )
    best_epoch = metrics.select_best_setting(results, ["epoch"]).first()["epoch"]
    report = {
        "fit_seconds": fit_seconds,
        "validation": scores,
        "best_model": paths[best_epoch],
    }
    write_report(spark, output, "tune_warp_epochs", **report)
    return results.withColumn("is_best", col("epoch") == best_epoch)
