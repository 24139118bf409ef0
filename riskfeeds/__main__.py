"""CLI entry point for ``python -m riskfeeds`` and ``spark-submit riskfeeds/__main__.py``."""

from riskfeeds.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
