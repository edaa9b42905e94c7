"""Entry point for ``python -m mansard`` and ``spark-submit``."""

import sys

from mansard.cli import main

if __name__ == "__main__":
    sys.exit(main())
