"""CLI entry point for ``python -m tillwatch`` and ``spark-submit``."""

import sys

from tillwatch.cli.main import main

sys.exit(main())
