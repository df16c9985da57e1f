"""CLI: ``python -m fleetrisk.llm JOB DATA_DIR [options]``."""

import sys

from fleetrisk.cli import main
from fleetrisk.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
