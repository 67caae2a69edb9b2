"""CLI entry point for ``python -m gatelens`` and ``spark-submit``."""

from gatelens.cli import main

if __name__ == "__main__":
    main()
