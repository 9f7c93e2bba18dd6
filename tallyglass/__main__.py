"""CLI entry point for `python -m tallyglass`."""

import sys

from tallyglass.cli import main

if __name__ == "__main__":
    sys.exit(main())
