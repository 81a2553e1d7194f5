"""CLI entry point for `python -m viewledger` and `spark-submit`."""

import sys

from viewledger.cli import main

sys.exit(main())
