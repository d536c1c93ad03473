"""Entry point for ``python -m skyqueue``."""

import sys

from skyqueue.cli import main

if __name__ == "__main__":
    sys.exit(main())
