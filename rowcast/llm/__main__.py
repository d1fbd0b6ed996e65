"""CLI entry point. Run with ``python -m rowcast.llm <command>``, or pass this file to ``spark-submit`` on a cluster."""

from rowcast.llm.cli import main

if __name__ == "__main__":
    main()
