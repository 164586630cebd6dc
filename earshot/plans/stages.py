"""Encode the splits once, then fit, evaluate and serve both factor models from the saved files."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from earshot.columns import RANK, SCORE, TRACK, TRACK_NUMBER, USER
from earshot.defaults import K
from earshot.models import als, warp
from earshot.models.als import AlsSettings
from earshot.models.warp import WarpSettings
from earshot.operators.counts import union_with_label
from earshot.operators.lists import flatten
from earshot.operators.skew import join_lookup
from earshot.plans import training
from earshot.plans.encoding import encode_splits
from earshot.session import run_concurrently
from earshot.sources.reports import as_records, write_report
from earshot.sources.scratch import frees_scratch, output_folder


def train_from_encoded_splits(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    output: str | None = None,
    als_settings: AlsSettings = AlsSettings(),
    warp_settings: WarpSettings = WarpSettings(),
    user_share: float = 1.0,
    k: int = K,
) -> DataFrame:
    """Encode the splits, fit ALS and WARP models on them, and recommend tracks to test users.

    The model stages depend on the encoding stage only through its output files. Each saves its
    model with the stored index mapping, and reports its fit time and validation and test metrics.
    """
    output = output_folder(spark, output, "train_from_encoded_splits")
    encode_splits(spark, folder, size, output)
    run_stage = partial(_run_model_stage, spark, output, size, user_share, k)
    stages = {
        "als": partial(run_stage, als.fit, als_settings),
        "warp": partial(run_stage, warp.fit, warp_settings),
    }
    return union_with_label(
        dict(zip(stages, run_concurrently(spark, stages.values()))), "model"
    )


@frees_scratch
def _run_model_stage(
    spark: SparkSession,
    folder: str,
    size: str,
    user_share: float,
    k: int,
    fit: Callable,
    settings: Any,
) -> DataFrame:
    sample_options = {"user_share": user_share, "seed": settings.seed}
    inputs = training.read_inputs(spark, folder, size, encoded=True, **sample_options)
    model = training.fit_and_save(fit, inputs, settings, folder)
    heldout_metrics, lists = run_concurrently(
        spark,
        [
            lambda: as_records(training.score_on_heldout(model, inputs.splits, k)),
            partial(training.publish_lists, model, inputs.splits["test"], k, folder),
        ],
    )
    write_report(
        spark,
        folder,
        f"evaluate_{model.settings['algorithm']}",
        heldout=heldout_metrics,
    )
    indexed = join_lookup(
        flatten(lists), model.tracks.select(TRACK, TRACK_NUMBER), TRACK, "left"
    )
    return indexed.select(USER, RANK, TRACK_NUMBER, TRACK, SCORE)
