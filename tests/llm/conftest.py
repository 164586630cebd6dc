import pytest

from earshot.llm import set_verification, shards
from tests.llm import made_up


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from rows, using the named table's schema."""
    return lambda name, rows: spark.createDataFrame(made_up.table(name, rows))


@pytest.fixture
def many_shards(monkeypatch):
    monkeypatch.setattr(shards, "SHARD_BYTES", 30_000)
    monkeypatch.setattr(set_verification, "TILE_SHINGLES", 1500)
    monkeypatch.setattr(set_verification, "WAVE_GROWTH", 2)
