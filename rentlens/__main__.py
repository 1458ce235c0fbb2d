"""Entry point for ``python -m rentlens``."""

import sys

from rentlens.cli import main

sys.exit(main())
