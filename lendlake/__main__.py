"""Entry point for `python -m lendlake` and `spark-submit`."""

import sys

from lendlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
