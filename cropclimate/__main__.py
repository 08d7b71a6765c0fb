"""Entry point for ``python -m cropclimate`` and ``spark-submit``."""

import sys

from cropclimate.cli import main

if __name__ == "__main__":
    sys.exit(main())
