"""CLI entry point. Run with ``python -m rowcast``, or pass this file to ``spark-submit``."""

from rowcast.cli import main

if __name__ == "__main__":
    main()
