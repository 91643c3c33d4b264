"""CLI entry point for `python -m closingbell` and `spark-submit`."""

from closingbell.cli import main

if __name__ == "__main__":
    main()
