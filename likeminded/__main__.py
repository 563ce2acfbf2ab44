"""Command-line entry point: ``python -m likeminded --help``."""

import sys

from likeminded.cli import main

sys.exit(main())
