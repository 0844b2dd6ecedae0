"""Run a job with ``python -m nearpass``, or by passing this file to ``spark-submit``."""

import sys

from nearpass.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
