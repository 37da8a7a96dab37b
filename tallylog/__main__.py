"""Entry point for ``python -m tallylog`` and ``spark-submit``."""

import sys

from tallylog.cli import main

if __name__ == "__main__":
    sys.exit(main())
