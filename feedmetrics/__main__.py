"""Entry point for `python -m feedmetrics` and `spark-submit`."""

import sys

from feedmetrics.cli import main

if __name__ == "__main__":
    sys.exit(main())
