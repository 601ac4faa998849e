"""Entry point for `python -m lakesmith` and `spark-submit`."""

import sys

from lakesmith.cli import main

if __name__ == "__main__":
    sys.exit(main())
