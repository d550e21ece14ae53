"""CLI entry point for ``python -m shopmill``."""

import sys

from shopmill.cli import main

sys.exit(main())
