"""CLI entry point for `python -m tarnhouse`, also usable as the spark-submit application file."""

import sys

from tarnhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
