"""Save and load factor models and encoding dictionaries.

A model folder contains the tables ``model_users.parquet`` and ``model_tracks.parquet``, and a
``model.json`` manifest with the model's rank, sizes and settings. Additional models in the same
folder use a prefix other than ``model``.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from earshot.columns import BIAS, FEATURES, TRACK, USER
from earshot.models.factors import FactorModel, ModelError
from earshot.operators.encoding import INDEX_COLUMNS, Dictionaries, Dictionary
from earshot.session import run_concurrently
from earshot.sources import files
from earshot.sources.logs import LOG_COLUMNS, check_size
from earshot.sources.scratch import materialize_all
from earshot.sources.tables import check_columns, read_table, write_table

SIDES = {USER: "users", TRACK: "tracks"}
VECTOR_COLUMNS = {
    FEATURES: ("array<float>", "array<double>"),
    BIAS: ("float", "double"),
}


def vectors_path(folder: str, key: str, name: str = "model") -> str:
    return files.join(folder, f"{name}_{SIDES[key]}.parquet")


def save_model(model: FactorModel, folder: str) -> FactorModel:
    """Save a model, overwriting a previous save, and return it backed by the saved tables.

    The manifest is marked incomplete while the tables are written, so an interrupted save can
    never be loaded as a mixture of two models.
    """
    spark = model.users.sparkSession
    factors = {USER: model.users, TRACK: model.tracks}
    manifest_path = files.join(folder, "model.json")
    if files.exists(spark, manifest_path):
        # The model's lineage may include the tables that are about to be overwritten.
        factors = dict(zip(factors, materialize_all(*factors.values())))
    elif any(files.exists(spark, vectors_path(folder, key)) for key in SIDES):
        raise FileExistsError(
            f"{folder} holds a handed-over model, which is not replaced"
        )
    files.write_json(spark, manifest_path, {"complete": False})
    writes = [
        partial(write_table, df, vectors_path(folder, key))
        for key, df in factors.items()
    ]
    users, tracks = run_concurrently(spark, writes)
    files.write_json(
        spark,
        manifest_path,
        {"complete": True, "shape": _shape(model), "settings": model.settings},
    )
    return replace(model, users=users, tracks=tracks)


def load_model(
    spark: SparkSession, folder: str, handed_over: bool = False, name: str = "model"
) -> FactorModel:
    """Load a model, rejecting incomplete saves and inconsistent vector lengths.

    Set ``handed_over`` for a model written by an external system, which may have no manifest.
    """
    manifest = _read_manifest(spark, folder, handed_over, name)
    reads = [partial(_read_vectors, spark, folder, key, name) for key in SIDES]
    model = FactorModel.from_tables(
        *run_concurrently(spark, reads), manifest.get("settings")
    )
    if manifest and manifest["shape"] != _shape(model):
        raise ModelError(
            f"{folder} holds {_shape(model)}, but {manifest['shape']} was saved"
        )
    return model


def load_track_vectors(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Load only the track factors and rank of a saved or externally written model."""
    _read_manifest(spark, folder, handed_over=True, name="model")
    tracks = _read_vectors(spark, folder, TRACK, "model")
    return tracks, FactorModel.from_tables(tracks.filter(lit(False)), tracks).rank


def save_dictionaries(
    dictionaries: Dictionaries, folder: str, size: str = "all"
) -> Dictionaries:
    """Save or overwrite both dictionaries for ``size``; return them backed by the saved tables."""

    def save(dictionary: Dictionary) -> Dictionary:
        path = _dictionary_path(folder, dictionary.key, size)
        return replace(dictionary, entries=write_table(dictionary.entries, path))

    spark = dictionaries.users.entries.sparkSession
    return Dictionaries(
        *run_concurrently(spark, [partial(save, d) for d in dictionaries])
    )


def load_dictionaries(
    spark: SparkSession, folder: str, size: str = "all"
) -> Dictionaries:
    """Load the user and track dictionaries written by ``save_dictionaries``."""

    def load(key: str) -> Dictionary:
        required = {key: LOG_COLUMNS[key], INDEX_COLUMNS[key]: ("int",)}
        entries = read_table(spark, _dictionary_path(folder, key, size), required)
        return Dictionary(key, entries, entries.count())

    return Dictionaries(*run_concurrently(spark, [partial(load, key) for key in SIDES]))


def _dictionary_path(folder: str, key: str, size: str) -> str:
    return files.join(folder, f"dictionary_{SIDES[key]}_{check_size(size)}.parquet")


def _read_manifest(
    spark: SparkSession, folder: str, handed_over: bool, name: str
) -> dict:
    path = files.join(folder, f"{name}.json")
    if handed_over and not files.exists(spark, path):
        return {}
    manifest = files.read_json(spark, path)
    if not manifest or not manifest["complete"]:
        raise ModelError(f"{folder} holds no completely saved model")
    return manifest


def _read_vectors(spark: SparkSession, folder: str, key: str, name: str) -> DataFrame:
    path = vectors_path(folder, key, name)
    if not files.exists(spark, path):
        raise ModelError(f"the model lacks {path}")
    vectors = read_table(spark, path, {key: LOG_COLUMNS[key]})
    check_columns(vectors, VECTOR_COLUMNS, path)
    return vectors


def _shape(model: FactorModel) -> dict[str, int]:
    return {"rank": model.rank, "n_users": model.n_users, "n_tracks": model.n_tracks}
