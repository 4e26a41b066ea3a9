"""Entry point for ``python -m joinwave`` and ``spark-submit``."""

import sys

from joinwave.cli import main

sys.exit(main())
