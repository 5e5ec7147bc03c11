"""Corpus job CLI: ``python -m funnelrank.llm JOB --data DIR [--output DIR] [--set ...]``."""

import sys
from collections.abc import Sequence

from funnelrank import cli
from funnelrank.catalog import discover_jobs
from funnelrank.llm import jobs


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected corpus job."""
    return cli.main(
        argv,
        discover_jobs(jobs),
        "Preparing a text corpus for language-model training.",
    )


if __name__ == "__main__":
    sys.exit(main())
