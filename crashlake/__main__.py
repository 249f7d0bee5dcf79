"""Entry point for ``python -m crashlake``."""

import sys

from crashlake.cli import main

sys.exit(main())
