"""The entry point for ``python -m gateline`` and for ``spark-submit``."""

import sys

from gateline.cli import main

if __name__ == "__main__":
    sys.exit(main())
