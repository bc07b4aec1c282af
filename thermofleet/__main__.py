"""CLI entry point for `python -m thermofleet` and `spark-submit`."""

from thermofleet.cli import main

if __name__ == "__main__":
    main()
