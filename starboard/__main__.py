"""CLI entry point for ``python -m starboard`` and ``spark-submit``."""

from starboard.cli import main

if __name__ == "__main__":
    main()
