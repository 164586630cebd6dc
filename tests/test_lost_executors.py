"""Tests that results are unchanged when shuffle output is lost and recomputed."""

import threading
from contextlib import contextmanager

import pytest

from earshot.plans import warp
from tests.helpers import rows


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by periodically unregistering the executor's shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(12):
            if not stop_event.wait(0.5):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def test_training_is_deterministic_under_shuffle_loss(spark, awkward):
    with losing_shuffle_output(spark):
        actual = rows(warp.fit_warp(spark, awkward))
    assert actual == rows(warp.fit_warp(spark, awkward))
