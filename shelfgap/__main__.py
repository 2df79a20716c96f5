"""CLI entry point: ``python -m shelfgap --help``."""

import sys

from shelfgap.cli import main

if __name__ == "__main__":
    sys.exit(main())
