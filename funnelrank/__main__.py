"""CLI entry point for ``python -m funnelrank`` and ``spark-submit``."""

import sys

from funnelrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
