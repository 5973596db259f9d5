"""Entry point for `python -m launchlens` and spark-submit."""

import sys

from launchlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
