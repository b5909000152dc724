"""CLI entry point, run with `python -m sessionmill` or passed as the script to `spark-submit`."""

from sessionmill.cli import main

if __name__ == "__main__":
    main()
