"""CLI entry point for ``python -m authlens`` and ``spark-submit``."""

from authlens.cli import main

if __name__ == "__main__":
    main()
