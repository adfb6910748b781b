"""CLI entry point for ``python -m stockwarden`` and ``spark-submit``."""

from stockwarden.cli import main

if __name__ == "__main__":
    main()
