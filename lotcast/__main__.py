"""Entry point for ``python -m lotcast``. This file can also be passed to ``spark-submit``."""

import sys

from lotcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
