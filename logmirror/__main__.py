"""Entry point for ``spark-submit`` and ``python -m logmirror``."""

import sys

from logmirror.cli import main

if __name__ == "__main__":
    sys.exit(main())
