"""CLI entry point: run ``python -m ratewright``, or pass this file to ``spark-submit``."""

import sys

from ratewright.cli import main

sys.exit(main())
