"""CLI entry point for `python -m payoutlake` and `spark-submit payoutlake/__main__.py`."""

from payoutlake.cli import main

if __name__ == "__main__":
    main()
