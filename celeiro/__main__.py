"""CLI entry point for ``python -m celeiro`` and ``spark-submit``."""

from celeiro.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
