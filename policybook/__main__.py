"""Entry point for ``python -m policybook`` and ``spark-submit``."""

import sys

from policybook.cli import main

if __name__ == "__main__":
    sys.exit(main())
