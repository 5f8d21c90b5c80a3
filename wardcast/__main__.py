"""Entry point for ``python -m wardcast`` and ``spark-submit``."""

import sys

from wardcast.cli import main

sys.exit(main())
