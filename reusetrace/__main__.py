"""Entry point for ``python -m reusetrace`` and for ``spark-submit``."""

import sys

from reusetrace.cli import main

if __name__ == "__main__":
    sys.exit(main())
