"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of iterative jobs, and gives Spark true
sizes for choosing join strategies.
"""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from earshot.session import SHUFFLE_CLEANUP_KEY, configured, run_concurrently
from earshot.sources import files

logger = logging.getLogger(__name__)

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


class _Scope(NamedTuple):
    """The table folder and checkpoints owned by a ``scratch_scope``."""

    folder: str
    checkpoints: list[DataFrame]


_application_folders: dict[str, str] = {}
_scope: ContextVar[_Scope | None] = ContextVar("scratch scope", default=None)
_planning_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="earshot-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output`` if given, or a new folder path that is exempt from scratch cleanup."""
    folder = str(output) if output else _new_folder(spark, job)
    logger.info("%s writes to %s", job, folder)
    return folder


def materialize(
    frame: DataFrame,
    reader: SparkSession | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, using the ``reader`` session if given.

    Filters on the ``partition_by`` column then benefit from partition pruning.
    """
    spark = reader or frame.sparkSession
    scope = _scope.get()
    path = files.join(
        scope.folder if scope else _application_folder(spark), uuid.uuid4().hex
    )
    frame.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, [partial(materialize, frame) for frame in frames]
    )


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows during the write."""
    observation = Observation()
    materialized = materialize(frame.observe(observation, count("*").alias("rows")))
    return materialized, observation.get["rows"]


def checkpoint(frame: DataFrame) -> DataFrame:
    """Store a DataFrame as a reliable checkpoint.

    For array columns this is several times faster than Parquet, but it provides neither accurate
    size statistics nor column pruning.
    """
    sc = frame.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(frame.sparkSession))
    checkpointed = frame.checkpoint()
    if scope := _scope.get():
        scope.checkpoints.append(checkpointed)
    return checkpointed


def checkpoint_with_partitioning(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving partitioning and sort order so joins avoid reshuffling it.

    AQE is disabled during planning because adaptive plans do not report their output partitioning.
    """
    conf = frame.sparkSession.conf
    with _planning_lock:
        original_aqe = conf.get(AQE_ENABLED_KEY)
        conf.set(AQE_ENABLED_KEY, "false")
        try:
            frame._jdf.queryExecution().executedPlan()
        finally:
            conf.set(AQE_ENABLED_KEY, original_aqe)
    return checkpoint(frame)


class RollingCheckpointer:
    """Checkpoint an iterative job, retaining only the latest checkpoints and no shuffle files."""

    def __init__(self, max_checkpoints: int = 1):
        self._kept = max_checkpoints
        self._made: list[DataFrame] = []

    def checkpoint(self, frame: DataFrame) -> DataFrame:
        with _planning_lock, configured(
            frame.sparkSession, {SHUFFLE_CLEANUP_KEY: "true"}
        ):
            frame = frame.select("*")
        self._made.append(checkpoint(frame))
        if len(self._made) > self._kept:
            _delete_checkpoint(self._made.pop(0))
        return self._made[-1]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., list[DataFrame]]]:
    """On exit, delete the scratch tables and checkpoints created within the block.

    Yields ``materialize_all`` bound to the outer scope, for results that must outlive the block.
    """
    scope = _Scope(_new_folder(spark, "scratch"), [])
    outer_context = copy_context()
    fs, hadoop_path = files.resolve_hadoop_path(spark, scope.folder)
    fs.mkdirs(hadoop_path)
    token = _scope.set(scope)
    try:
        yield partial(outer_context.run, materialize_all)
    finally:
        _scope.reset(token)
        fs.delete(hadoop_path, True)
        for checkpointed in scope.checkpoints:
            _delete_checkpoint(checkpointed)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in a ``scratch_scope``. The job's result must not depend on its scratch data."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def _delete_checkpoint(checkpointed: DataFrame) -> None:
    """Delete the files of a checkpoint created by ``checkpoint`` in this run."""
    path = checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    fs, hadoop_path = files.resolve_hadoop_path(checkpointed.sparkSession, path)
    fs.delete(hadoop_path, True)


def _application_folder(spark: SparkSession) -> str:
    """Return the application's scratch folder, retained until exit as results may depend on it."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = _new_folder(spark, "scratch")
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders.setdefault(app_id, folder)
    return _application_folders[app_id]


def _new_folder(spark: SparkSession, label: str) -> str:
    return files.join(shared_folder(spark), f"earshot-{label}-{uuid.uuid4().hex}")
