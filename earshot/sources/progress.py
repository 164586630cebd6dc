"""Completion markers that let a multi-stage job resume after an interruption."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from earshot.sources import files

logger = logging.getLogger(__name__)


class StageTracker:
    """Track a job's completed stages in its output folder.

    A stage is marked complete only after all its writes have returned, so a partially written
    stage is rerun. Resuming requires the original settings and unchanged ``inputs`` files, so
    stages from different runs are never mixed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        job_name: str,
        settings: Mapping[str, Any],
        inputs: Sequence[str] = (),
    ):
        settings = {
            **settings,
            "inputs": files.listing_digest(spark, *inputs) if inputs else None,
        }
        self._spark = spark
        self._folder = files.join(output, "progress", job_name)
        path = files.join(self._folder, "settings.json")
        saved_config = files.read_json(spark, path)
        if saved_config is None:
            files.write_json(spark, path, settings)
        elif saved_config != json.loads(json.dumps(settings)):
            raise ValueError(
                f"{output} holds a run with other settings or inputs: {saved_config}"
            )

    def once(self, stage: str, action: Callable[[], Any]) -> Any:
        """Run a stage and return its result, or return the saved result if already complete."""
        if marker := files.read_json(self._spark, self._marker_path(stage)):
            logger.info("stage %s has already finished", stage)
            return marker["figures"]
        return self.mark(stage, action())

    def is_done(self, stage: str) -> bool:
        return files.read_json(self._spark, self._marker_path(stage)) is not None

    def mark(self, stage: str, result: Any = None) -> Any:
        """Mark a stage as complete and record its result."""
        files.write_json(self._spark, self._marker_path(stage), {"figures": result})
        return result

    def _marker_path(self, stage: str) -> str:
        return files.join(self._folder, f"{stage}.done.json")
