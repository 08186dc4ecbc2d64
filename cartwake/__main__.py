"""Entry point for ``python -m cartwake`` and ``spark-submit``."""

import sys

from cartwake.cli import main

if __name__ == "__main__":
    sys.exit(main())
