"""Resumable end-to-end experiment, from raw logs to a comparison of the three models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from earshot.defaults import BETAS, SEED, TRAIN_SHARE, K
from earshot.models import als, warp
from earshot.models.als import AlsSettings
from earshot.models.warp import WarpSettings
from earshot.operators import metrics
from earshot.operators.counts import distinct_users, union_with_label
from earshot.operators.popularity import recommend_chart
from earshot.plans import training
from earshot.plans.encoding import encode_splits
from earshot.plans.popularity import tune_chart
from earshot.plans.preparation import prepare_splits, prepare_test
from earshot.session import run_concurrently, create_local_table
from earshot.sources.lists import read_lists, write_lists
from earshot.sources.logs import check_size, log_path
from earshot.sources.models import load_model
from earshot.sources.progress import StageTracker
from earshot.sources.reports import write_report
from earshot.sources.scratch import frees_scratch, output_folder
from earshot.sources.splits import Splits, read_splits

MODELS = ("popularity", "als", "warp")


@frees_scratch
def run_full_experiment(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    output: str | None = None,
    train_share: float = TRAIN_SHARE,
    betas: Sequence[float] = BETAS,
    als_settings: AlsSettings = AlsSettings(),
    warp_settings: WarpSettings = WarpSettings(),
    seed: int = SEED,
    k: int = K,
) -> DataFrame:
    """Prepare and encode the splits, fit all three models, publish their lists and compare them.

    All models are trained on the same users and evaluated on all test users; cold-start users
    score 0. A rerun with the same ``output`` skips completed stages, and fails if the settings or
    input logs have changed.
    """
    output = output_folder(spark, output, "run_full_experiment")
    settings = {
        "splits": [str(folder), check_size(size), train_share, seed],
        "models": [list(betas), als_settings.describe(), warp_settings.describe()],
        "k": k,
    }
    log_paths = [log_path(folder, dataset) for dataset in (size, "test")]
    tracker = StageTracker(spark, output, "run_full_experiment", settings, log_paths)

    def prepare_train_val() -> int:
        shares = {"user_share": 1.0, "train_share": train_share}
        return prepare_splits(spark, folder, size, output, seed=seed, **shares).count()

    n_pairs, _ = run_concurrently(
        spark,
        [
            partial(tracker.once, "splits", prepare_train_val),
            partial(
                tracker.once,
                "test",
                lambda: prepare_test(spark, folder, output).count(),
            ),
        ],
    )
    splits = read_splits(spark, output, size)
    tracker.once("encoding", lambda: encode_splits(spark, output, size, output).count())

    def run_factor_model(name: str, fit: Callable, model_settings: Any) -> None:
        def train() -> None:
            inputs = training.read_inputs(
                spark, output, size, encoded=True, names=("train",)
            )
            training.fit_and_save(fit, inputs, model_settings, output)

        def publish() -> None:
            model = load_model(spark, training.model_folder(output, name))
            training.publish_lists(model, splits["test"], k, output)

        tracker.once(f"{name}_model", train)
        tracker.once(f"{name}_lists", publish)

    publish_popularity = partial(_publish_popularity_lists, splits, betas, k, output)
    run_concurrently(
        spark,
        [
            partial(tracker.once, "popularity_lists", publish_popularity),
            partial(run_factor_model, "als", als.fit, als_settings),
            partial(run_factor_model, "warp", warp.fit, warp_settings),
        ],
    )
    comparison = _compare_models(spark, splits["test"], k, output)
    n_pairs_col = lit(n_pairs).cast("bigint").alias("n_pairs")
    return comparison.select("model", n_pairs_col, *comparison.columns[1:])


def _publish_popularity_lists(
    splits: Splits, betas: Sequence[float], k: int, output: str
) -> None:
    chart, best, sweep = tune_chart(splits["train"], splits["val"], betas, k)
    write_report(
        chart.sparkSession,
        output,
        "tune_popularity",
        validation=sweep,
        beta=best["beta"],
    )
    write_lists(
        recommend_chart(chart, distinct_users(splits["test"])), output, "popularity"
    )


def _compare_models(
    spark: SparkSession, test: DataFrame, k: int, output: str
) -> DataFrame:
    model_lists = run_concurrently(
        spark, [partial(read_lists, spark, output, name) for name in MODELS]
    )
    matches = metrics.match_lists(
        union_with_label(dict(zip(MODELS, model_lists)), "model"), test, k, ["model"]
    )
    served_metrics = metrics.mean_metrics(
        matches, k, create_local_table(spark, zip(MODELS), "model string")
    )
    return metrics.count_unserved_as_zero(served_metrics, test)
