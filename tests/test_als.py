"""Tests for fitting, tuning and updating ALS models, checked against dense least squares."""

import time
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS
from earshot.sources.models import load_model
from earshot.sources.scratch import RollingCheckpointer, checkpoint
from tests.helpers import rows


def collect_factors(factors_df):
    factor_rows = rows(factors_df)
    user_factors = {
        int(entity_id): vector
        for side, entity_id, vector in factor_rows
        if side == "user"
    }
    return user_factors, {
        entity_id: vector for side, entity_id, vector in factor_rows if side == "track"
    }


def test_rolling_checkpoint_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    shuffled_df = spark.range(100).repartition(3, "id")
    checkpointed_df = RollingCheckpointer().checkpoint(shuffled_df)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_files
    assert rows(checkpointed_df) == [(i,) for i in range(100)]
