"""Entry point script for running the CLI with ``spark-submit``."""

import sys

from picmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
