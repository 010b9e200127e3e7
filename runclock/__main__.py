"""CLI entry point for ``python -m runclock`` and ``spark-submit runclock/__main__.py``."""

import sys

from runclock.cli import main

sys.exit(main())
