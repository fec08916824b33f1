"""CLI entry point for ``python -m fleetwright`` and ``spark-submit``."""

import sys

from fleetwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
