"""Tests for the command-line interface."""

import pytest

from earshot import cli
from earshot.plans.popularity import sweep_damping
from earshot.sources.models import load_model
from tests.helpers import assert_same_rows, rows


def test_rejects_unknown_size_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        cli.main(["prepare_splits", "anywhere", "--size", "medium"])
    assert "invalid choice" in capsys.readouterr().err


def test_passes_list_options_to_job_and_saves_result(spark, tiny, tmp_path, capsys):
    result_path = str(tmp_path / "sweep")
    cli.main(
        [
            "sweep_damping",
            tiny,
            "--betas",
            "0",
            "7.5",
            "--k",
            "5",
            "--save-result",
            result_path,
        ]
    )
    assert "ndcg_at_k" in capsys.readouterr().out
    expected_df = sweep_damping(spark, tiny, betas=(0, 7.5), k=5)
    assert_same_rows(
        *(sorted(rows(df)) for df in (spark.read.parquet(result_path), expected_df))
    )


def test_exposes_model_settings_as_options(spark, tiny, tmp_path):
    output_dir = str(tmp_path)
    cli.main(["encode_splits", tiny, "--output", output_dir])
    cli.main(
        [
            "fit_warp",
            output_dir,
            "--encoded",
            "--output",
            output_dir,
            "--rank",
            "3",
            "--blocks",
            "1",
        ]
    )
    model = load_model(spark, tmp_path / "model_warp")
    assert (model.rank, model.settings["blocks"], model.settings["epochs"]) == (3, 1, 1)
