"""CLI entry point for `python -m siteledger`."""

import sys

from siteledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
