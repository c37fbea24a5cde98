"""CLI entry point for ``python -m caretables`` and ``spark-submit``."""

import sys

from caretables.cli import main

if __name__ == "__main__":
    sys.exit(main())
