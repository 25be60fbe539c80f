"""Entry point for ``python -m lexigraph``."""

import sys

from lexigraph.cli import main

if __name__ == "__main__":
    sys.exit(main())
