"""CLI entry point: ``python -m yearbook --help``."""

import sys

from yearbook.cli import main

sys.exit(main())
