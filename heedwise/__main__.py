"""Entry point for ``python -m heedwise`` and ``spark-submit``."""

import sys

from heedwise.cli import main

sys.exit(main())
