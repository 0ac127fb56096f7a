"""Run a job with ``python -m giftledger`` or ``spark-submit``."""

import sys

from giftledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
