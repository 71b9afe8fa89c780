"""Entry point for `python -m tallystream` and for `spark-submit`."""

import sys

from tallystream.cli import main

sys.exit(main())
