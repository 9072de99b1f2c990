"""CLI entry point for ``python -m gaugelake`` and ``spark-submit``."""

from gaugelake.cli import main

if __name__ == "__main__":
    main()
