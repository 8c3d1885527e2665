"""Entry point for ``python -m ordersentry`` and ``spark-submit``."""

import sys

from ordersentry.cli import main

if __name__ == "__main__":
    sys.exit(main())
