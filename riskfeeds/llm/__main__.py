"""Entry point for ``python -m riskfeeds.llm`` and ``spark-submit``."""

from riskfeeds.llm.cli import main

if __name__ == "__main__":
    main()
