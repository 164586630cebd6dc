import pytest

from earshot import cli
from earshot.llm import queries
from earshot.llm.__main__ import main
from tests.llm.made_up import assert_rows, write_tables


def test_every_operator_has_cli_job_with_help():
    assert len(cli.discover_jobs([queries])) == 10
    for name in cli.discover_jobs([queries]):
        with pytest.raises(SystemExit) as exc_info:
            main([name, "--help"])
        assert exc_info.value.code == 0


def test_rescan_reuses_ledger_findings(spark, tmp_path):
    # Dummy password, not a real credential.
    data_dir = write_tables(
        tmp_path, documents=[(1, "password=made-up-for-this-test"), (2, "none")]
    )
    ledger_path = f"{data_dir}/ledger"
    for output_path in (f"{data_dir}/first", f"{data_dir}/second"):
        main(
            [
                "secret_findings",
                data_dir,
                "--ledger",
                ledger_path,
                "--save-result",
                output_path,
            ]
        )
        findings_df = spark.read.parquet(output_path).select("doc_id", "spans")
        assert_rows(findings_df, [(1, "assign:0:30"), (2, "")])
        assert spark.read.parquet(ledger_path).count() == 2
