"""CLI entry point for ``python -m fleetrisk`` and ``spark-submit``."""

import sys

from fleetrisk.cli import main

if __name__ == "__main__":
    sys.exit(main())
