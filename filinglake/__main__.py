"""Entry point for `python -m filinglake` and spark-submit."""

import sys

from filinglake.cli import main

sys.exit(main())
