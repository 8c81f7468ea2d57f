"""Entry point for ``python -m tickerframe`` and ``spark-submit``."""

from tickerframe.cli import main

if __name__ == "__main__":
    main()
