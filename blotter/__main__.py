"""CLI entry point: run `python -m blotter --help`, or pass this file to `spark-submit`."""

import sys

from blotter.cli import main

if __name__ == "__main__":
    sys.exit(main())
