"""Entry point for ``python -m tickloom`` and for ``spark-submit``."""

from tickloom.cli import main

main()
