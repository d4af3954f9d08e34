"""CLI entry point for `python -m tierflow` and `spark-submit`."""

from tierflow.cli import main

main()
