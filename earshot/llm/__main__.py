"""CLI for the text operators: ``python -m earshot.llm JOB FOLDER [options]``."""

from __future__ import annotations

from collections.abc import Sequence

from earshot import cli
from earshot.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    cli.run_command(
        "earshot.llm",
        "Text preparation jobs on Spark.",
        cli.discover_jobs([queries]),
        argv,
    )


if __name__ == "__main__":
    main()
