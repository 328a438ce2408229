"""CLI entry point for ``python -m picmill``."""

import sys

from picmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
