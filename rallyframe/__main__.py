"""CLI entry point for ``python -m rallyframe`` and ``spark-submit``."""

from rallyframe.cli import main

if __name__ == "__main__":
    main()
