"""CLI entry point for ``python -m tidestar`` and ``spark-submit``."""

import sys

from tidestar.cli import main

if __name__ == "__main__":
    sys.exit(main())
