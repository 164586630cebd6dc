"""Tests that two models' recommendation overlap is the same for encoded and raw track ids."""

import pytest

from earshot.models import catalogue, search
from earshot.sources.models import load_model
from tests.helpers import rows


def load_model_and_refit(spark, data_dir):
    return [
        load_model(spark, data_dir, handed_over=True, name=name)
        for name in ("model", "refit")
    ]


def test_skips_id_encoding_for_large_catalogue_and_small_k(spark, awkward):
    models = load_model_and_refit(spark, awkward)
    assert all(
        result is original
        for result, original in zip(catalogue.encode_track_ids(models, k=1), models)
    )
