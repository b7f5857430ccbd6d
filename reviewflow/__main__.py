"""CLI entry point for ``python -m reviewflow`` and ``spark-submit``."""

from reviewflow.cli import main

if __name__ == "__main__":
    main()
