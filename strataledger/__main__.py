"""CLI entry point; this file can also be passed to ``spark-submit``."""

from strataledger.cli import main

main()
