"""Entry point for ``python -m rainshed`` and ``spark-submit``."""

import sys

from rainshed.cli import main

if __name__ == "__main__":
    sys.exit(main())
